"""A merge-on-read table that supports upserts on plain Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalrisk.operators.groups import latest
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import new_version, iter_committed_versions

SNAPSHOT = "snapshot"
CHANGES = "changes"
LIVE_FILE = "live.json"
BUCKET_ROWS, MAX_BUCKETS = 4_000_000, 100_000


class Part(NamedTuple):
    """A snapshot or delta folder under the table root. `buckets` is nonzero only for a snapshot."""

    name: str
    size: int
    buckets: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a bucketed snapshot plus subsequent deltas.

    Each upsert commits its rows as a delta in a new version, so an interrupted write leaves the
    previous state readable. Reads return the row with the highest `precedence` values for each
    key, breaking ties by the latest write. Upserts are therefore idempotent.

    When there are `max_changes` deltas, or their size exceeds the snapshot's, the newest deltas of
    similar size are compacted. The snapshot is rewritten only if the deltas then total at least
    `rewrite_share` of its size in bytes, which keeps the cost proportional to the changed data.
    """

    root: Folder
    schema: StructType
    key: Sequence[str]
    precedence: Sequence[str] = ()
    max_changes: int = 16
    rewrite_share: float = 0.25

    def exists(self) -> bool:
        return bool(self.parts())

    def parts(self) -> list[Part]:
        """Return the table's live parts, oldest first. Unreferenced parts may be expired."""
        version = next(iter_committed_versions(self.root), None)
        return (
            [Part(*part) for part in version.read_json(LIVE_FILE)["parts"]]
            if version
            else []
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which must be unique by key."""
        self._write_snapshot(rows, rows.count())

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update `rows`, which must be unique by key."""
        parts = self._write_changes(rows, self.parts())
        deltas = [part for part in parts if not part.buckets]
        snapshot_size = sum(part.size for part in parts if part.buckets)
        deltas_exceed_snapshot = (
            0 < snapshot_size < sum(part.size for part in deltas[1:])
        )
        if len(deltas) < self.max_changes and not deltas_exceed_snapshot:
            return
        if len(parts_to_compact := _select_parts_to_compact(deltas)) > 1:
            compacted_df = self._winners(
                [self._rows(part) for part in parts_to_compact]
            )
            parts = self._write_changes(compacted_df, parts[: -len(parts_to_compact)])
        if sum(part.size for part in parts) >= (1 + self.rewrite_share) * snapshot_size:
            self._write_snapshot(self.read(), self._rows(*parts).count())

    def read(self) -> DataFrame:
        """Return the current rows. Deltas are merged by bucketed join, without a snapshot shuffle."""
        parts = self.parts()
        if not parts:
            return self.root.spark.createDataFrame([], self.schema)
        changed_dfs = [self._rows(part) for part in parts if not part.buckets]
        if not changed_dfs:
            return self._rows(parts[0])
        if not parts[0].buckets:
            return self._winners(changed_dfs)
        snapshot_df = self._bucketed(parts[0])
        keys = self._keyed(self._rows(*parts[1:])).select("_key")
        if self.precedence:
            changed_dfs.insert(
                0, snapshot_df.join(keys, "_key", "left_semi").drop("_key")
            )
        return (
            snapshot_df.join(keys, "_key", "left_anti")
            .drop("_key")
            .union(self._winners(changed_dfs))
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, without shuffling the snapshot."""
        typed_keys = keys_df.select(
            *[F.col(k).cast(self.schema[k].dataType) for k in self.key]
        )
        keys = self._keyed(typed_keys).select("_key")
        parts = self.parts()
        keyed_dfs = (
            self._bucketed(p) if p.buckets else self._keyed(self._rows(p))
            for p in parts
        )
        matched_dfs = [
            df.join(keys, "_key", "left_semi").drop("_key") for df in keyed_dfs
        ]
        return self._winners(matched_dfs) if matched_dfs else self.read()

    def _winners(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        sequenced_dfs = [
            df.withColumn("_written", F.lit(i)) for i, df in enumerate(dfs)
        ]
        union_df = reduce(DataFrame.union, sequenced_dfs)
        return latest(union_df, self.key, [*self.precedence, "_written"]).drop(
            "_written"
        )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        """Add a struct join key. Nulls in structs compare equal, so bucketed joins are null-safe."""
        return rows.withColumn("_key", F.struct(*self.key))

    def _rows(self, *parts: Part) -> DataFrame:
        paths = [(self.root / part.name).path for part in parts]
        return self.root.spark.read.schema(self.schema).parquet(*paths)

    def _bucketed(self, snapshot: Part) -> DataFrame:
        spark = self.root.spark
        schema = self._keyed(self._rows(snapshot)).schema.toNullable()
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (_key) INTO {snapshot.buckets} BUCKETS LOCATION {{path}}",
                path=(self.root / snapshot.name).qualified(),
            )
            return spark.table(name)

    def _write_snapshot(self, rows: DataFrame, n_rows: int) -> None:
        spark = rows.sparkSession
        buckets = min(
            max(spark.sparkContext.defaultParallelism, n_rows // BUCKET_ROWS),
            MAX_BUCKETS,
        )
        partitioned_df = self._keyed(rows.to(self.schema.toNullable())).repartition(
            buckets, "_key"
        )
        with new_version(self.root) as version, _temporary_table_name(spark) as name:
            path = (version / SNAPSHOT).qualified()
            partitioned_df.write.bucketBy(buckets, "_key").saveAsTable(
                name, "parquet", path=path
            )
            self._note_parts(version, [], SNAPSHOT, buckets)

    def _write_changes(self, rows: DataFrame, existing_parts: list[Part]) -> list[Part]:
        with new_version(self.root) as version:
            rows.to(self.schema.toNullable()).write.parquet((version / CHANGES).path)
            return self._note_parts(version, existing_parts, CHANGES)

    def _note_parts(
        self, version: Folder, existing_parts: list[Part], kind: str, buckets: int = 0
    ) -> list[Part]:
        part_folder = version / kind
        name = part_folder.path.removeprefix(f"{self.root.path}/")
        parts = [*existing_parts, Part(name, part_folder.extent().size, buckets)]
        version.write_json(LIVE_FILE, {"parts": parts})
        return parts


def _select_parts_to_compact(deltas: Sequence[Part]) -> Sequence[Part]:
    """Select the trailing deltas to compact.

    Starts at the oldest delta that is no larger than all later ones combined. Compaction at least
    doubles that delta, which limits write amplification. Falls back to the last two deltas.
    """
    for start, part in enumerate(deltas):
        if part.size <= sum(later.size for later in deltas[start + 1 :]):
            return deltas[start:]
    return deltas[-2:]


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    name = f"keyed_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
