"""Reproducible random ordering and permutation of entire tables."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalrisk.functions.draws import lot, hash_bucket
from vitalrisk.functions.values import constant
from vitalrisk.operators.ranges import ROWS_PER_RANGE, range_bits
from vitalrisk.spec import SEED

# Just under the number of rows that a window keeps in its fastest buffer.
RING_ROWS = 3_800


def assign_buckets(df: DataFrame, key: str, seed: int, bucket_rows: int) -> DataFrame:
    """Add a seeded key hash (`_lot`), its `_bucket`, and the bucket's row offset (`_before`).

    A bucket holds at most about `bucket_rows` rows, regardless of table size. Buckets are grouped
    into a bounded number of ranges whose offsets are computed on the driver. Bucket offsets come
    from a cumulative sum within each range.
    """
    n_rows = df.count()
    coarse_bits = range_bits(df.sparkSession, n_rows)
    fine_bits = max(coarse_bits, (n_rows // bucket_rows).bit_length())
    hashed = df.withColumn("_lot", lot(key, seed, "shuffle")).withColumns(
        {
            "_range": hash_bucket("_lot", coarse_bits),
            "_bucket": F.shiftright("_lot", 64 - fine_bits),
        }
    )
    range_sizes = dict(hashed.groupBy("_range").count().collect())
    range_offsets = list(
        accumulate((range_sizes.get(i, 0) for i in range(2**coarse_bits)), initial=0)
    )
    offset = F.get(constant(range_offsets, "array<bigint>"), "_range")
    if fine_bits == coarse_bits:
        return hashed.withColumn("_before", offset)
    offset += F.sum("count").over(
        Window.partitionBy("_range").orderBy("_bucket")
    ) - F.col("count")
    bucket_offsets = (
        hashed.groupBy("_range", "_bucket")
        .count()
        .select("_bucket", offset.alias("_before"))
    )
    return hashed.join(bucket_offsets, "_bucket")


def with_position(
    df: DataFrame, key: str, seed: int = SEED, bucket_rows: int = 2 * ROWS_PER_RANGE
) -> DataFrame:
    """Add `position`, a zero-based index in a seeded random order that depends only on the keys."""
    row_number = F.row_number().over(Window.partitionBy("_bucket").orderBy("_lot", key))
    position = (F.col("_before") + row_number - 1).alias("position")
    return assign_buckets(df, key, seed, bucket_rows).select(*df.columns, position)


def assign_rings(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Assign each row to a random `_ring`, a bounded-size cycle ordered by the key hash `_lot`.

    The next row in a ring is equally likely to be any other row of the table. Rotating values
    within rings is therefore a random permutation that costs one balanced shuffle, whereas ranking
    the table twice and joining on the rank would cost four.
    """
    n_rings = df.count() // RING_ROWS + 1
    hashed = df.withColumn("_lot", lot(key, seed, "ring"))
    return hashed.withColumn("_ring", F.pmod("_lot", F.lit(n_rings)))


def permute(df: DataFrame, key: str, column: str, seed: int = SEED) -> DataFrame:
    """Randomly permute one column across all rows and add `donor_id`, the source row's key."""
    ring_window = Window.partitionBy("_ring").orderBy("_lot", key)
    running_window = ring_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def get_next_in_ring(col_name: str) -> Column:
        is_last = F.lead(key).over(ring_window).isNull()
        return F.when(is_last, F.first(col_name).over(running_window)).otherwise(
            F.lead(col_name).over(ring_window)
        )

    permuted_cols = {
        column: get_next_in_ring(column),
        "donor_id": get_next_in_ring(key),
    }
    return assign_rings(df, key, seed).withColumns(permuted_cols).drop("_lot", "_ring")
