"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; `queries` applies them to a directory of tables. Unless
documented otherwise:

- null text is treated as empty, and text is never truncated;
- every input row produces an output row, so duplicate rows produce duplicate results;
- empty input produces an empty result with the usual schema;
- an operator reads only the columns it specifies, so extra columns cannot cause name collisions;
- results are independent of row order, partitioning and task retries.
"""
