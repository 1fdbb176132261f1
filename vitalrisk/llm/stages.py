"""A resumable pipeline that checkpoints the output of each stage to a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import new_version, read_output, iter_committed_versions
from vitalrisk.sources.tables import table_path

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
_ROWS, _ORIGIN = "rows", "origin.json"


def read_stage(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest committed output of a stage."""
    return read_output(spark, f"{output_dir}/{name}", _ROWS)


def run_stages(stages: Sequence[Stage], input_dir: str, root: Folder) -> DataFrame:
    """Run `stages` in order on the `documents` table, passing each output to the next stage.

    Each output is committed with lineage metadata: the size and modification time of the documents
    and the versions of all upstream outputs. A stage is skipped if its lineage is unchanged.
    Changes to a stage's code are not detected and require a new `root`.
    """
    spark = root.spark
    source = Folder(root.spark, table_path(input_dir, "documents"))
    lineage = {
        "documents": source.qualified(),
        **source.extent()._asdict(),
        "through": [],
    }
    docs = spark.read.parquet(source.path)
    for name, stage in stages:
        version = next(iter_committed_versions(root / name), None)
        if version is None or version.read_json(_ORIGIN) != lineage:
            with new_version(root / name) as version:
                stage(spark, docs, input_dir).write.parquet((version / _ROWS).path)
                version.write_json(_ORIGIN, lineage)
        docs = spark.read.parquet((version / _ROWS).path)
        lineage["through"].append(version.qualified())
    return docs
