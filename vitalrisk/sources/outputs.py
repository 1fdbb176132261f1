"""Versioned job outputs with atomic commits.

Each run writes to a new numbered version of its output folder and commits it once all writes
succeed. Readers see the latest committed version, so a rerun replaces all outputs atomically, a
model is never paired with another run's scaler, and an interrupted run has no visible effect.
Old versions are left to the storage retention policy. A folder supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from vitalrisk.functions.values import quoted
from vitalrisk.runtime import run_concurrently, new_scratch_path
from vitalrisk.sources.files import Folder

COMMIT_MARKER_FILE = "_SEALED"
# Points to a recent version, so the latest can be found without listing every version.
VERSION_HINT_FILE = "_RECENT"


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> Folder:
    """Return the folder at `output_dir`, defaulting to a new scratch path in the shared folder."""
    return Folder(spark, output_dir or new_scratch_path(spark, job_name))


def _version_name(number: int) -> str:
    return f"v{number:08d}"


def _iter_version_numbers(root: Folder) -> Iterator[int]:
    """Yield version numbers, newest first, listing the folder only for versions before the hint."""
    try:
        version_hint = root.read_json(VERSION_HINT_FILE)["version"]
    except (FileNotFoundError, ValueError):
        version_hint = 0
    recent = list(
        takewhile(lambda number: root.has(_version_name(number)), count(version_hint))
    )
    yield from reversed(recent)
    listed = (
        int(name[1:])
        for name in reversed(root.names())
        if re.fullmatch(r"v\d{8}", name)
    )
    yield from (number for number in listed if number not in recent)


@contextmanager
def new_version(root: Folder) -> Iterator[Folder]:
    """Yield a new version folder to write to, and commit it if the block exits without an error."""
    number = next(_iter_version_numbers(root), 0) + 1
    yield root / _version_name(number)
    root.write_json(VERSION_HINT_FILE, {"version": number})
    (root / _version_name(number)).write_json(COMMIT_MARKER_FILE, {})


def iter_committed_versions(root: Folder) -> Iterator[Folder]:
    """Iterate over the committed versions, newest first."""
    versions = (root / _version_name(number) for number in _iter_version_numbers(root))
    return (version for version in versions if version.has(COMMIT_MARKER_FILE))


def current_version(spark: SparkSession, output_dir: str) -> Folder:
    """Return the folder of the latest committed version."""
    version = next(iter_committed_versions(Folder(spark, output_dir)), None)
    if version is None:
        raise FileNotFoundError(f"no run has finished writing to {output_dir}")
    return version


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read an output table from the latest committed version."""
    return spark.read.parquet((current_version(spark, output_dir) / name).path)


def write_table(
    df: DataFrame, target: Folder, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back, so downstream steps do not recompute it."""
    df.write.parquet(target.path, partitionBy=partition_by)
    written_df = df.sparkSession.read.schema(df.schema).parquet(target.path)
    return written_df.select(*map(quoted, df.columns))


def write_tables(
    folder: Folder, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Write independent tables concurrently. Pass a callable if building one triggers Spark jobs."""

    def write(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(), folder / name
        )

    return dict(
        zip(
            tables,
            run_concurrently(folder.spark, [partial(write, name) for name in tables]),
        )
    )
