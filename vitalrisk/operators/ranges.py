"""Exact ranks and running sums over groups of any size.

A window partitioned by group sorts each group in one task. This module first range-partitions the
rows into ranges of similar size. Windows then run within each range, and the few groups that span
several ranges add an offset from their preceding ranges. Range boundaries affect only load
balancing, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalrisk.functions.batches import stack_columns
from vitalrisk.functions.values import quoted
from vitalrisk.operators.groups import join_groups
from vitalrisk.runtime import parallelism

RANGE_COLUMN = "_range"
MAX_RANGE_BITS = 16
RANGES_PER_TASK = 4
ROWS_PER_RANGE = 100_000
SAMPLES_PER_RANGE = 16


def range_bits(spark: SparkSession, n_rows: int = 0) -> int:
    """Return log2 of the number of ranges to partition a table into."""
    target_ranges = max(RANGES_PER_TASK * parallelism(spark), n_rows // ROWS_PER_RANGE)
    return min((target_ranges - 1).bit_length(), MAX_RANGE_BITS)


def _sort_key(by: Sequence[str], order_by: Sequence[str]) -> dict[str, Column]:
    # Adding 0 normalises -0.0 to 0.0; a binary search would otherwise treat them as distinct.
    parts = [f"xxhash64({', '.join(map(quoted, by))})", *map(quoted, order_by)]
    return {f"_key{i}": F.expr(f"double({part}) + 0D") for i, part in enumerate(parts)}


def _bucketizer_splits(edges: np.ndarray) -> list[float]:
    return np.unique([-np.inf, *edges, np.inf]).tolist()


@dataclass(frozen=True, eq=False)
class RangePartitioner:
    """Range partitioner for rows ordered by group hash, then by one or two finite columns.

    Boundaries are fixed values, so range assignment is deterministic across passes and retries.
    """

    by: Sequence[str]
    order: Sequence[str]
    cuts: np.ndarray

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        n_rows: int | None = None,
    ) -> RangePartitioner:
        """Choose boundaries at evenly spaced quantiles of a bounded random sample of `df`."""
        if not 1 <= len(order_by) <= 2:
            raise ValueError("ranges follow one or two columns")
        n_rows = df.count() if n_rows is None else n_rows
        n_ranges = 2 ** range_bits(df.sparkSession, n_rows)
        keys = df.select(
            *[part.alias(name) for name, part in _sort_key(by, order_by).items()]
        )
        fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1))
        samples = stack_columns(
            keys.sample(fraction=fraction, seed=0).toArrow().columns
        )
        if samples.size == 0:
            return cls(by, order_by, np.zeros((len(samples), 1)))
        quantile_indices = np.arange(1, n_ranges) * samples.shape[1] // n_ranges
        return cls(
            by, order_by, samples[:, np.lexsort(samples[::-1])[quantile_indices]]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's range ID, which increases with the sort order.

        `Bucketizer` only searches scalar values. Each sort key component is therefore first mapped
        to a bucket index that records whether it is below, at or above each boundary value. The
        indices form the digits of a mixed-radix number that compares with the boundaries in the
        same way as the composite key.
        """
        sort_key = _sort_key(self.by, self.order)
        next_floats = np.nextafter(self.cuts, np.finfo(float).max)
        splits = [
            _bucketizer_splits(edges) for edges in np.hstack([self.cuts, next_floats])
        ]
        digit_cols = [f"{name}_place" for name in sort_key]
        encoded_key, encoded_bounds = "0", 0
        for digit_col, edges, bounds in zip(digit_cols, splits, self.cuts):
            encoded_key = f"({encoded_key}) * {len(edges)} + {digit_col}"
            encoded_bounds = encoded_bounds * len(edges) + np.searchsorted(
                edges, bounds
            )
        key_bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(sort_key), outputCols=digit_cols
        )
        range_bucketizer = Bucketizer(
            splits=_bucketizer_splits(encoded_bounds),
            inputCol="_number",
            outputCol="_found",
        )
        encoded_df = key_bucketizer.transform(df.withColumns(sort_key)).withColumn(
            "_number", F.expr(encoded_key)
        )
        range_id = F.expr("coalesce(int(_found), 0)").alias(RANGE_COLUMN)
        return range_bucketizer.transform(encoded_df).select(*df.columns, range_id)


def with_range_offsets(
    bucketed: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Add the group's cumulative weight `_before` and `_through` each range, and its `_total`.

    All three are null for a group contained in one range. Each boundary splits at most one group,
    so the broadcast table has at most two rows per boundary.
    """
    running_window = Window.partitionBy(*by).orderBy(RANGE_COLUMN)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*by, RANGE_COLUMN)
        .agg(F.sum(weight).alias("_inside"))
        .withColumns(
            {
                "_through": F.sum("_inside").over(running_window),
                "_total": F.sum("_inside").over(group_window),
            }
        )
        .where("_inside < _total")
        .withColumn("_before", F.expr("_through - _inside"))
        .drop("_inside")
    )
    return join_groups(bucketed, F.broadcast(offsets), [*by, RANGE_COLUMN], "left")


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based rank within each group, ascending by `order_by`, which should have no ties.

    `df` is read several times, so materialise it first if it is expensive to compute.
    """
    bucketed = RangePartitioner.balanced(df, by, order_by).assign(df)
    local_rank = F.row_number().over(
        Window.partitionBy(*by, RANGE_COLUMN).orderBy(*order_by)
    )
    rank = F.coalesce("_before", F.lit(0)) + local_rank
    return with_range_offsets(bucketed, by, F.lit(1)).select(
        *df.columns, rank.alias(output_col)
    )
