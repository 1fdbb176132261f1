from vitalrisk.cli import main
from vitalrisk.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
