"""Per-group operations that are robust to data skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_GROUPS = 10_000


def join_groups(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, matching null keys as `groupBy` does."""
    right_keys = {name: f"_other_{name}" for name in by}
    # Use plain equality when either key is non-nullable, as it is much faster on integer keys.
    join_conditions = [
        (
            F.col(name).eqNullSafe(F.col(right_keys[name]))
            if left.schema[name].nullable and right.schema[name].nullable
            else F.col(name) == F.col(right_keys[name])
        )
        for name in by
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def with_group_stats(
    df: DataFrame,
    stats: DataFrame,
    by: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join each row to its group's `stats`, whose column `n` is the group size.

    The `max_broadcast` largest groups use a broadcast join, so their rows are not shuffled. Any
    remaining groups use a shuffle join, and each holds at most 1 / `max_broadcast` of the rows.
    In that case `stats` is read twice, so it should be materialised.
    """
    largest_groups = stats.orderBy(F.desc("n"), *by).limit(max_broadcast).toArrow()
    lookup = F.broadcast(df.sparkSession.createDataFrame(largest_groups, stats.schema))
    joined = join_groups(df, lookup, by)
    if largest_groups.num_rows < max_broadcast:
        return joined
    return joined.unionByName(
        join_groups(join_groups(df, lookup, by, "left_anti"), stats, by)
    )


def latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with nulls sorting lowest.

    Uses an aggregation so that keys with many versions are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*key_cols)
        .agg(latest_row)
        .select(*key_cols, "_winner.*")
        .select(*df.columns)
    )


def deduplicate_within_batches(
    df: DataFrame, key_cols: Sequence[str], count_by: str | None = None
) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    Batch `dropDuplicates` pre-aggregates before its shuffle, but the streaming version does not.
    Call this before a stateful operator so that a hot key does not overload a single task.
    With `count_by`, add `nearby`: the number of remaining rows in the batch with the same value
    in that column.
    """
    schema = (
        df.withColumn("nearby", F.lit(0).cast("bigint")).schema
        if count_by
        else df.schema
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduped = batch.filter(
                ~batch.select(key_cols).to_pandas().duplicated().to_numpy()
            )
            if count_by:
                group_ids = (
                    deduped[count_by]
                    .dictionary_encode(null_encoding="encode")
                    .indices.to_numpy()
                )
                deduped = deduped.append_column(
                    "nearby", pa.array(np.bincount(group_ids)[group_ids])
                )
            yield deduped

    return df.mapInArrow(deduplicate_batches, schema)
