"""Cached row blocks for multi-pass training and aggregation.

Rows are hash-partitioned by key into blocks of bounded size, and each block is cached in binary
form. Each pass then sends Python a few buffers instead of converting every row again. Block
contents depend only on the data and the seed, so results are independent of cluster size. Blocks
are also checkpointed, so partitions lost with an executor can be reloaded without recomputation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrisk.functions.batches import matrix_to_list_array
from vitalrisk.functions.draws import lot
from vitalrisk.learning.model import limit_feature_magnitude
from vitalrisk.operators.parcels import pack_records, unpack_records
from vitalrisk.operators.scaling import Scaler
from vitalrisk.runtime import materialize, small_arrow_batches
from vitalrisk.spec import TableSpec

TASK_BYTES = 256 * 2**20
# Maximum number of partial sums combined at once by a task or by the driver.
FAN_IN = 64


class Block(NamedTuple):
    """A random subset of a table: standardised features (one column per record) and labels."""

    number: int
    held_out: bool
    features: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class CachedBlocks:
    """A cached DataFrame of blocks. Use it as a context manager to unpersist it on exit."""

    table: DataFrame
    count: int
    tasks: int
    dtype: type

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        spec: TableSpec,
        scaler: Scaler,
        n_rows: int,
        block_rows: int,
        seed: int,
        held_out: Column | None = None,
        dtype: type = np.float32,
    ) -> CachedBlocks:
        """Partition `n_rows` valid rows into blocks, with as many more for any `held_out` rows.

        The scaler was not fitted on held-out rows, so they can be arbitrarily far from its mean.
        They stay in double precision regardless of `dtype`, exactly as they would during scoring.
        """
        n_blocks = math.ceil(n_rows / block_rows)
        total_bytes = n_rows * len(spec.features) * np.dtype(dtype).itemsize
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(n_blocks, max(parallelism, math.ceil(total_bytes / TASK_BYTES)))
        # A single integer group key lets Spark use radix sort instead of comparing rows. Held-out
        # group IDs start at a multiple of `n_tasks` to co-locate each with its training block.
        held_out_offset = math.ceil(n_blocks / n_tasks) * n_tasks

        def pack_block(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            is_held_out, block_id = divmod(key[0].as_py(), held_out_offset)
            hashes, labels, x = unpack_records(group, spec)
            order = np.argsort(hashes, kind="stable")
            if is_held_out:
                z = scaler.standardized(limit_feature_magnitude(x[:, order]))
            else:
                z = scaler.standardized(x[:, order]).astype(dtype)
            return pa.table(
                {
                    "number": [block_id],
                    "held_out": [bool(is_held_out)],
                    "features": [z.tobytes()],
                    "labels": [labels[order].astype(np.int32).tobytes()],
                }
            )

        key_hash = lot(spec.key, seed, "block")
        group_offset = (
            0 if held_out is None else F.when(held_out, held_out_offset).otherwise(0)
        )
        blocks_df = (
            pack_records(
                df, spec, key_hash, F.pmod(key_hash, F.lit(n_blocks)) + group_offset
            )
            .repartitionById(n_tasks, "_group")
            .groupBy("_group")
            .applyInArrow(
                pack_block,
                "number bigint, held_out boolean, features binary, labels binary",
            )
        )
        return cls(materialize(blocks_df).persist(), n_blocks, n_tasks, dtype)

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *_) -> None:
        self.table.unpersist()

    def where(self, condition: str) -> CachedBlocks:
        return replace(self, table=self.table.where(condition))

    def total(
        self, partition_fn: Callable[[Iterator[Block]], np.ndarray]
    ) -> np.ndarray:
        """Apply `partition_fn` to each partition's blocks in one Spark job and sum the vectors."""
        dtype = self.dtype

        def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                for block_id, held_out, features, labels in zip(*batch.columns):
                    y = np.frombuffer(labels.as_buffer(), np.int32)
                    z = np.frombuffer(
                        features.as_buffer(), float if held_out.as_py() else dtype
                    )
                    yield Block(
                        block_id.as_py(), held_out.as_py(), z.reshape(-1, y.size), y
                    )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "sums": matrix_to_list_array(
                        partition_fn(unpack_blocks(batches))[None]
                    )
                }
            )

        with small_arrow_batches(self.table.sparkSession):
            partial_sums_df = self.table.mapInArrow(
                aggregate_partition, "sums array<double>"
            )
            return tree_sum_vectors(partial_sums_df, self.tasks)


def tree_sum_vectors(
    partial_sums_df: DataFrame, n_partitions: int, fan_in: int = FAN_IN
) -> np.ndarray:
    """Sum one `sums` vector per partition using a tree reduction with a deterministic order."""
    nodes_df = partial_sums_df.selectExpr("spark_partition_id() AS node", "sums")
    while n_partitions > fan_in:
        nodes_df = (
            nodes_df.groupBy(F.expr(f"node div {fan_in} AS parent"))
            .agg(F.expr("sort_array(collect_list(struct(node, sums))).sums AS parts"))
            .selectExpr(
                "parent AS node",
                "aggregate(slice(parts, 2, size(parts)), parts[0], "
                "(a, b) -> zip_with(a, b, (x, y) -> x + y)) AS sums",
            )
        )
        n_partitions = math.ceil(n_partitions / fan_in)
    return np.sum([sums for _, sums in sorted(nodes_df.collect())], axis=0)
