import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, setting, load_valid_checkups
from vitalrisk.functions.draws import lot
from vitalrisk.operators.shuffling import assign_buckets, permute, with_position
from vitalrisk.plans import preparation
from vitalrisk.sources.cohort import draw_cohort
from vitalrisk.spec import CLINICAL_RANGES, VITALS, FeatureRanges


def are_uncorrelated(a, b) -> bool:
    return abs(np.corrcoef(a, b)[0, 1]) < 5 / math.sqrt(len(a))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_positions_are_a_random_permutation(spark, request, tables):
    rows = preparation.shuffle_rows(spark, request.getfixturevalue(tables)).toPandas()
    assert sorted(rows.position) == list(range(len(rows)))
    assert are_uncorrelated(rows.position, rows.record_id.rank())
    assert are_uncorrelated(rows.dropna().position, rows.dropna().risk_level)


def test_positions_depend_only_on_keys_and_seed(spark):
    first = with_position(spark.range(1000), "id")
    with setting(spark, "spark.sql.shuffle.partitions", 300):
        second = with_position(spark.range(999, -1, -1, 3), "id")
    assert_same_rows(first, second)
    assert first.intersect(with_position(spark.range(1000), "id", seed=1)).count() < 10
    assert with_position(spark.range(0), "id").isEmpty()


@pytest.mark.parametrize("n", [1_000, 100_000])
def test_sort_bucket_size_is_bounded_as_table_grows(spark, n):
    buckets = (
        assign_buckets(spark.range(n), "id", 42, bucket_rows=100)
        .groupBy("_bucket")
        .count()
    )
    assert buckets.agg(F.max("count")).first()[0] < 150
    sorted_df = with_position(spark.range(n), "id", bucket_rows=100).orderBy(
        lot("id", 42, "shuffle")
    )
    assert sorted_df.toArrow()["position"].to_pylist() == list(range(n))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_permute_column_uses_each_source_value_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids, x, y = load_valid_checkups(data_dir)
    original_by_id = dict(zip(ids.tolist(), np.column_stack([x, y]).tolist()))
    rows = preparation.permute_column(spark, data_dir).collect()
    assert sorted(row.record_id for row in rows) == sorted(row.donor_id for row in rows)
    assert len(rows) == len(original_by_id)
    for row in rows:
        age, _, *other_values = original_by_id[row.record_id]
        assert list(row[2:]) == [age, original_by_id[row.donor_id][1], *other_values]
    ranks = {record_id: rank for rank, record_id in enumerate(sorted(original_by_id))}
    assert are_uncorrelated(
        *zip(*[(ranks[row.record_id], ranks[row.donor_id]) for row in rows])
    )


@pytest.mark.parametrize("n", [0, 1, 2, 9000])
def test_permute_preserves_nulls_and_is_independent_of_partitioning(spark, n):
    df = spark.range(n).withColumn("v", F.expr("nullif(id % 3, 0)"))
    permuted = permute(df, "id", "v")
    assert Counter(row.v for row in permuted.collect()) == Counter(
        row.v for row in df.collect()
    )
    assert_same_rows(permuted, permute(df.repartition(5), "id", "v"))


def test_cohort_is_balanced_uniform_and_independent(spark, medium_dir):
    cohort = (
        preparation.generate_cohort(spark, medium_dir).toPandas().sort_values("row_id")
    )
    class_size = 8400
    assert cohort.row_id.tolist() == list(range(3 * class_size))
    assert (cohort.risk_level == cohort.row_id // class_size).all()
    for label, rows in cohort.groupby("risk_level"):
        for name, ranges in CLINICAL_RANGES.items():
            low, high = ranges.by_class[label]
            assert (rows[name].min(), rows[name].max()) == (low, high)
            assert all(value == round(value, ranges.decimals) for value in rows[name])
            assert abs(rows[name].mean() - (low + high) / 2) < 1.5 * (
                high - low
            ) / math.sqrt(class_size)
        assert np.abs(
            rows[list(VITALS)].corr().to_numpy() - np.eye(6)
        ).max() < 5 / math.sqrt(class_size)


def test_cohort_supports_custom_ranges_and_is_deterministic(spark):
    ranges = {"dose": FeatureRanges(((0.0, 1.0), (5.0, 5.0)), decimals=2)}
    cohort = draw_cohort(spark, 50, ranges, label="arm")
    assert cohort.columns == ["row_id", "dose", "arm"]
    assert cohort.where("arm = 1 AND dose = 5").count() == 50
    assert_same_rows(cohort, draw_cohort(spark, 50, ranges, label="arm"))
    assert draw_cohort(spark, 0).isEmpty()
    with pytest.raises(ValueError, match="one range per class"):
        draw_cohort(spark, 1, ranges | CLINICAL_RANGES)
