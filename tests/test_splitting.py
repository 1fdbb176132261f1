import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, logged_stages, setting, read_stored_rows
from vitalrisk.functions.draws import lot
from vitalrisk.operators import splitting
from vitalrisk.operators.splitting import (
    SPLITS,
    split_sizes,
    with_folds,
    with_hash_split,
    with_stratified_split,
)
from vitalrisk.plans import preparation
from vitalrisk.runtime import create_local_df
from vitalrisk.spec import TableSpec

SPEC = TableSpec("id", (), "label", ("a", "b", "c"))


def make_labelled_df(spark, class_counts):
    labels = [label for label, n in class_counts.items() for _ in range(n)]
    return create_local_df(spark, list(enumerate(labels)), "id bigint, label int")


def test_balanced_classes_split_evenly():
    assert split_sizes({0: 400, 1: 400, 2: 400}) == dict.fromkeys(
        range(3), (280, 40, 80)
    )


def test_remainder_ties_are_broken_by_lowest_label():
    assert split_sizes({0: 3, 1: 3, 2: 3}) == {0: (2, 1, 0), 1: (2, 0, 1), 2: (2, 0, 1)}


@given(st.dictionaries(st.integers(0, 9), st.integers(1, 10**15), min_size=1))
def test_split_sizes_are_exact_and_proportional(class_counts):
    sizes = split_sizes(class_counts)
    n = sum(class_counts.values())
    train, val, test = map(sum, zip(*sizes.values()))
    assert (test, val) == (-(-n // 5), -(-(n - test) // 8))
    for label, split_counts in sizes.items():
        assert sum(split_counts) == class_counts[label] and min(split_counts) >= 0
        assert abs(split_counts[0] * n - class_counts[label] * train) < 2 * n


@pytest.mark.parametrize(
    "sizes", [{}, {1: 1}, {0: 2, 2: 1}, {0: 3, 1: 3, 2: 3}, {0: 9001, 1: 37, 2: 1}]
)
def test_stratified_row_counts_match_split_sizes(spark, sizes):
    rows = with_stratified_split(
        make_labelled_df(spark, sizes | {None: 4, 7: 2}), SPEC
    ).collect()
    expected = {
        (label, split): n
        for label, split_counts in split_sizes(sizes).items()
        for split, n in zip(SPLITS, split_counts)
    }
    assert Counter((row.label, row.split) for row in rows) == Counter(expected)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = make_labelled_df(spark, {0: 700, 1: 300, 2: 100})
    first = with_stratified_split(df, SPEC)
    with setting(spark, "spark.sql.shuffle.partitions", 300):
        second = with_stratified_split(df.orderBy(F.desc("id")).repartition(7), SPEC)
    assert_same_rows(first, second)
    assert first.exceptAll(with_stratified_split(df, SPEC, seed=1)).count() > 300


def test_large_class_is_split_in_hash_order_with_bounded_shuffle(spark, monkeypatch):
    monkeypatch.setattr(splitting, "SEARCH_CELLS", 16)
    for n in (2_000, 200_000):
        df = spark.range(0, n, 1, 2).withColumn("label", F.lit(0))
        with logged_stages(spark) as stages:
            split_df = with_stratified_split(df, SPEC)
        assert max(stage.shuffled for stage in stages) <= 2 * 2 * (16 + 3)
        ordered_splits = (
            split_df.orderBy(lot("id", 42, "split")).toArrow()["split"].to_pylist()
        )
        assert ordered_splits == np.repeat(SPLITS, split_sizes({0: n})[0]).tolist()


def test_rank_search_recovers_from_wrong_initial_bounds(spark):
    hashes = spark.range(1000).selectExpr("0 AS class", "id * 7 AS _lot")
    searches = [splitting._RankSearch(0, rank, 3000, 3100, 15) for rank in (10, 900)]
    narrowed = splitting._narrow_searches(
        hashes, splitting._narrow_searches(hashes, searches)
    )
    assert [(search.low, search.high) for search in narrowed] == [
        (63, 63),
        (6293, 6293),
    ]


def test_split_supports_string_keys(spark):
    df = make_labelled_df(spark, {0: 400, 1: 400}).withColumn(
        "id", F.expr("concat('visit ', id)")
    )
    counts = Counter(row.split for row in with_stratified_split(df, SPEC).collect())
    assert counts == {"train": 560, "val": 80, "test": 160}


def test_fold_sizes_per_class_differ_by_at_most_one_row(spark):
    rows = with_folds(
        make_labelled_df(spark, {0: 1000, 1: 11, 2: 2}), SPEC, 3
    ).collect()
    counts = Counter((row.label, row.fold) for row in rows)
    sizes = [sorted(counts[label, fold] for fold in range(3)) for label in range(3)]
    assert sizes == [[333, 333, 334], [3, 4, 4], [0, 1, 1]]


@pytest.mark.parametrize(
    "query", [preparation.stratified_split, preparation.stable_split]
)
def test_checkup_splits_are_independent_of_id_class_and_clinic(
    spark, medium_dir, query
):
    checkups = read_stored_rows(medium_dir, "checkups")
    checkups = [row for row in checkups if row["risk_level"] in (0, 1, 2)]
    splits = {row.record_id: row.split for row in query(spark, medium_dir).collect()}
    assert splits.keys() == {row["record_id"] for row in checkups}
    is_test = [splits[record_id] == "test" for record_id in sorted(splits)]
    assert abs(np.corrcoef(is_test, range(len(is_test)))[0, 1]) < 5 / math.sqrt(
        len(is_test)
    )
    for column in ("risk_level", "clinic_id"):
        counts = Counter((row[column], splits[row["record_id"]]) for row in checkups)
        for group, size in Counter(row[column] for row in checkups).items():
            for split, fraction in zip(SPLITS, (0.7, 0.1, 0.2)):
                assert (
                    abs(counts[group, split] - fraction * size)
                    <= 3 * math.sqrt(size) + 1
                )


def test_hash_split_assignments_are_stable_as_table_changes(spark):
    before = with_hash_split(make_labelled_df(spark, {0: 500}), "id").drop("label")
    after = with_hash_split(
        make_labelled_df(spark, {1: 2000}).repartition(3), "id"
    ).drop("label")
    assert before.exceptAll(after).isEmpty()
