import pytest
from pyspark.errors import PySparkException

from tests.llm.support import documents
from vitalrisk.llm.stages import read_stage, run_stages
from vitalrisk.sources.files import Folder


@pytest.fixture
def deliver(spark, tmp_path):
    def append_documents(*rows):
        documents(spark, rows).write.parquet(
            str(tmp_path / "documents.parquet"), mode="append"
        )

    append_documents((1, "a"), (2, "b"))
    return append_documents


@pytest.fixture
def run(spark, tmp_path, deliver):
    def run_pipeline(second_expression="repeat(text, 2)"):
        """Run the pipeline and return the executed stage names and the sorted output texts."""
        executed = []

        def make_stage(name, expression):
            def transform(spark, docs, input_dir):
                executed.append(name)
                return docs.selectExpr("doc_id", f"{expression} AS text")

            return name, transform

        stages = [
            make_stage("first", "upper(text)"),
            make_stage("second", second_expression),
        ]
        result = run_stages(stages, str(tmp_path), Folder(spark, tmp_path / "out"))
        return executed, sorted(row.text for row in result.collect())

    return run_pipeline


def test_resumes_from_stage_that_failed_mid_write(spark, tmp_path, run):
    with pytest.raises(PySparkException, match="stopped"):
        run("if(doc_id = 2, raise_error('stopped'), text)")
    with pytest.raises(FileNotFoundError):
        read_stage(spark, str(tmp_path / "out"), "second")
    assert run() == (["second"], ["AA", "BB"])
    assert run() == ([], ["AA", "BB"])


def test_new_documents_trigger_rerun_of_all_stages(run, deliver):
    run()
    deliver((3, "c"))
    assert run() == (["first", "second"], ["AA", "BB", "CC"])
