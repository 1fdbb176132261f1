"""Spark runtime helpers: session setup, shared storage and concurrent actions."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 * 2**20
# Maps each session using small batches to its reference count and the config value to restore.
_small_batch_ref_counts: dict[SparkSession, tuple[int, str | None]] = {}
_small_batch_lock = threading.Lock()


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Without `master`, `spark-submit` sets it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the call site of every column expression takes longer than planning it.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("vitalrisk").config(
        map=defaults | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder, named by `spark.checkpoint.dir`, that every executor can read and write.

    Only a session that runs on a single machine may leave it unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _local_temp_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="vitalrisk-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job that was given no output folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size to limit Python worker memory on very large rows.

    Reference-counted for concurrent jobs: the original setting is restored when the last one exits.
    """
    with _small_batch_lock:
        ref_count, original = _small_batch_ref_counts.get(spark) or (
            0,
            spark.conf.get(BATCH_BYTES_SETTING, None),
        )
        spark.conf.set(BATCH_BYTES_SETTING, str(SMALL_BATCH_BYTES))
        _small_batch_ref_counts[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _small_batch_lock:
            ref_count, original = _small_batch_ref_counts.pop(spark)
            if ref_count > 1:
                _small_batch_ref_counts[spark] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(BATCH_BYTES_SETTING)
            else:
                spark.conf.set(BATCH_BYTES_SETTING, original)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    shared_folder(spark)
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]
