"""Shared streaming utilities: file stream sources and exactly-once sinks."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vitalrisk.runtime import is_local_mode
from vitalrisk.sources.files import Folder
from vitalrisk.sources.keyed_table import KeyedTable
from vitalrisk.sources.outputs import new_version, iter_committed_versions
from vitalrisk.sources.tables import get_validated_schema, read_table, table_path

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 20_000
# By default Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# State is never evicted, so store it on disk and checkpoint only each batch's changelog.
# These defaults are skipped if the session already configures a state store provider.
STATE_DEFAULTS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that stores its checkpoint and output tables under `root`."""

    input_dir: str
    root: Folder
    poll_seconds: int = 0

    def arrivals(self, name: str, *required_columns: str) -> DataFrame:
        """Read a table as a stream, splitting its backlog into several micro-batches.

        A directory is read in place, and files added later are picked up. Spark can neither split
        a single file across batches nor detect appends to it, so a single-file table is staged as
        smaller files. It cannot be polled, and is rejected if it has changed since an earlier run.
        """
        spark = self.root.spark
        schema = get_validated_schema(spark, self.input_dir, name, *required_columns)
        source = Folder(spark, table_path(self.input_dir, name))
        if source.is_file():
            source = self._in_pieces(name, source)
        max_files = MAX_FILES_PER_BATCH
        if not self.poll_seconds:
            max_files = min(max_files, max(source.extent().files // MIN_BATCHES, 1))
        reader = spark.readStream.options(
            maxFilesPerTrigger=max_files, maxFileAge=MAX_FILE_AGE
        )
        return reader.schema(schema).parquet(source.path)

    def append_rows(self, stream: DataFrame, name: str) -> DataFrame:
        """Append new rows to the Parquet table `name`, and return that table."""
        path = (self.root / name).path
        self._run(stream.writeStream.format("parquet").option("path", path))
        return self.root.spark.read.schema(stream.schema).parquet(path)

    def keep_current(self, aggregated_df: DataFrame, table: KeyedTable) -> DataFrame:
        """Upsert each micro-batch's updated aggregates into `table`, and return its rows."""
        self.for_each_batch(aggregated_df, table.upsert, "update")
        return table.read()

    def for_each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Call `write_batch` on each micro-batch. An interrupted batch is replayed on restart."""
        self._run(
            stream.writeStream.outputMode(mode).foreachBatch(
                lambda df, _: write_batch(df)
            )
        )

    def _in_pieces(self, name: str, source: Folder) -> Folder:
        hint = "deliver a table that grows as a folder of files"
        if self.poll_seconds:
            raise ValueError(f"{source.path} is one file and cannot be polled; {hint}")
        staging_dir = self.root / "pieces" / name
        source_stats = source.extent()._asdict()
        version = next(iter_committed_versions(staging_dir), None)
        if version is None:
            df = read_table(self.root.spark, self.input_dir, name)
            rows_per_file = math.ceil(df.count() / MIN_BATCHES)
            with new_version(staging_dir) as version:
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    (version / "rows").path
                )
                version.write_json("source.json", source_stats)
        elif version.read_json("source.json") != source_stats:
            raise ValueError(
                f"{source.path} has changed since this job read it; "
                f"start again in a new output folder, and {hint}"
            )
        return version / "rows"

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", (self.root / "checkpoint").path)
        if self.poll_seconds:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        with _QUERY_START_LOCK, _temporary_settings(
            self.root.spark, _state_settings(self.root.spark)
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    settings = {}
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        settings = {
            name: spark.conf.get(name, value) for name, value in STATE_DEFAULTS.items()
        }
    if is_local_mode(spark):
        # Streaming doesn't coalesce small partitions; each state partition adds per-batch overhead.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config.

    A query copies the config at startup, so the overrides are only needed until then.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
