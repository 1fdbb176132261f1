import sys
from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, setting
from vitalrisk.operators.groups import (
    latest,
    with_group_stats,
    deduplicate_within_batches,
)
from vitalrisk.operators.ranges import (
    RANGE_COLUMN,
    RangePartitioner,
    range_bits,
    with_rank,
)
from vitalrisk.runtime import create_local_df


@pytest.fixture(scope="module")
def skewed(spark):
    """One group holds a third of the rows, and in it one value holds half."""
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"group {rng.randrange(500)}"]),
            rng.choice([0.0, -0.0, rng.random(), 1e9 + rng.random() * 1e-6]),
            2**62 + i * 4096,
        )
        for i in range(30_000)
    ]
    return create_local_df(spark, rows, "g string, v double, id bigint").repartition(5)


def test_rank_matches_row_number_window(skewed):
    row_number = F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))
    assert_same_rows(
        with_rank(skewed, ["g"], ["v", "id"], "rank"), skewed.select("*", row_number)
    )


def test_hot_keys_and_tied_values_are_balanced_across_ranges(spark, skewed):
    ranged_df = RangePartitioner.balanced(skewed, ["g"], ["v", "id"]).assign(skewed)
    range_sizes = Counter(row[RANGE_COLUMN] for row in ranged_df.collect())
    assert max(range_sizes.values()) < 3 * 30_000 / 2 ** range_bits(spark)


def test_few_groups_span_multiple_ranges(spark, skewed):
    ranged_df = RangePartitioner.balanced(skewed, ["g"], ["v"]).assign(skewed)
    spans_df = (
        ranged_df.groupBy("g")
        .agg(F.count_distinct(RANGE_COLUMN).alias("n"))
        .where("n > 1")
    )
    assert spans_df.agg(F.sum("n")).first()[0] < 2 * 2 ** range_bits(spark)
    assert (
        ranged_df.groupBy("g", "v")
        .agg(F.count_distinct(RANGE_COLUMN).alias("n"))
        .where("n > 1")
        .isEmpty()
    )


def test_rank_with_thousands_of_ranges(spark, skewed):
    with setting(spark, "spark.sql.shuffle.partitions", 1000):
        ranked_df = with_rank(skewed, ["g"], ["v", "id"], "rank")
    assert_same_rows(ranked_df, with_rank(skewed, ["g"], ["v", "id"], "rank"))


@pytest.mark.parametrize(
    "rows", [[], [("a", sys.float_info.max)], [("a", 1.0), ("b", -5e-324)]]
)
def test_rank_handles_empty_and_tiny_tables(spark, rows):
    ranked_df = with_rank(
        create_local_df(spark, rows, "g string, v double"), ["g"], ["v"], "rank"
    )
    assert_same_rows(ranked_df, [(*row, 1) for row in rows])


@pytest.mark.parametrize("max_broadcast", [1, 10, 502, 10_000])
def test_group_stats_join_to_all_rows_regardless_of_broadcast_limit(
    skewed, max_broadcast
):
    stats_df = skewed.groupBy("g").agg(F.count("*").alias("n"))
    expected = skewed.select("*", F.count("*").over(Window.partitionBy("g")))
    assert_same_rows(with_group_stats(skewed, stats_df, ["g"], max_broadcast), expected)


def test_latest_preserves_null_keys_and_null_values(spark):
    rows = [(None, 1, "old"), (None, 2, None), (1, None, "unversioned"), (1, 0, "new")]
    versions_df = create_local_df(spark, rows, "k int, version int, text string")
    assert_same_rows(
        latest(versions_df, ["k"], ["version"]), [(None, 2, None), (1, 0, "new")]
    )


def test_hot_key_is_deduplicated_within_batches_before_shuffle(spark):
    hot_key_df = spark.range(0, 9000, 1, 3).selectExpr("if(id % 3 = 0, 0, id) AS k")
    counts = Counter(
        row.k for row in deduplicate_within_batches(hot_key_df, ["k"]).collect()
    )
    assert len(counts) == 6001 and counts[0] == 3
