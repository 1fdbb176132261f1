"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support import logged_stages, setting, load_valid_checkups
from vitalrisk.learning.settings import TrainingSettings
from vitalrisk.plans import (
    end_to_end,
    holdout,
    ingestion,
    preparation,
    profiles,
    releases,
    runs,
)

ONE_EPOCH = {"settings": TrainingSettings(max_epochs=1)}


@pytest.fixture(autouse=True)
def nothing_is_small_enough_to_broadcast(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query, executed: bool = False) -> str:
        df = query(spark, small_dir)
        if executed:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def name_of(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize(
    "query",
    [
        preparation.generate_cohort,
        preparation.stratified_split,
        preparation.stable_split,
        preparation.attach_class_weights,
        releases.predict_proba,
        holdout.filter_predictions,
    ],
    ids=name_of,
)
def test_rows_are_returned_without_a_shuffle(plan_of, query):
    assert not re.search(r"\bExchange ", plan_of(query))


@pytest.mark.parametrize(
    ("query", "piece"),
    [
        (preparation.shuffle_rows, "_bucket"),
        (preparation.permute_column, "_ring"),
        (holdout.roc_curve, "_range"),
        (holdout.roc_auc, "_range"),
        (holdout.high_risk_threshold, "_range"),
        (holdout.missed_high_risk, "_range"),
        (runs.roc_auc_by_run, "_range"),
        (runs.early_stopping_replay, "page"),
    ],
    ids=name_of,
)
def test_windows_run_within_partitions_or_over_partition_totals(plan_of, query, piece):
    plan = plan_of(query)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(f"{piece}#" in window for window in windows)
    assert "SinglePartition" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(holdout.confusion_matrix)
    assert "ReadSchema: struct<label:int,probability:array<double>>" in plan
    assert "In(label, [0,1,2])" in plan
    assert "EqualTo(split,test)" in plan_of(runs.roc_auc_by_run)


@pytest.mark.parametrize(
    "query", [holdout.roc_curve, runs.early_stopping_replay], ids=name_of
)
def test_totals_and_rows_share_one_scan(plan_of, query):
    assert plan_of(query, executed=True).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [releases.predict_proba, releases.compare_models, releases.quantization_impact],
    ids=name_of,
)
def test_all_models_are_scored_in_one_python_udf_pass(plan_of, query):
    plan = plan_of(query)
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1


def count_table_scans(table: str, stages) -> int:
    return sum(
        location.endswith(f"/{table}]")
        for stage in stages
        for location in stage.scanned
    )


@pytest.mark.parametrize(
    ("job", "options", "table", "scans"),
    [
        (end_to_end.train_evaluate_export, ONE_EPOCH, "checkups", 3),
        (end_to_end.train_diagnose_score, ONE_EPOCH, "checkups", 3),
        (preparation.prepare_training_data, {}, "checkups", 4),
        (profiles.describe_continuous, {}, "lineitem", 3),
        (profiles.box_stats_skewed, {}, "events", 3),
        (holdout.probability_profile, {}, "holdout_scores", 3),
    ],
    ids=name_of,
)
def test_table_scan_count_is_bounded(spark, medium_dir, job, options, table, scans):
    with logged_stages(spark) as stages:
        job(spark, medium_dir, **options).collect()
    assert 0 < count_table_scans(f"{table}.parquet", stages) <= scans


def test_evaluation_scan_and_shuffle_counts_are_bounded(spark, medium_dir):
    with logged_stages(spark) as stages:
        releases.evaluate_saved_model(spark, medium_dir).collect()
    n_records = len(load_valid_checkups(medium_dir)[0])
    assert (
        count_table_scans("checkups.parquet", stages) == 1
        and 0 < count_table_scans("scores", stages) <= 6
    )
    assert 0 < sum(stage.shuffled > 2 * n_records for stage in stages) <= 2


def test_reading_merged_table_shuffles_only_changed_keys(spark, small_dir):
    merged_df = ingestion.merge_uploads(spark, small_dir)
    with logged_stages(spark) as stages:
        n_changed = sum(row.action != "kept" for row in merged_df.collect())
    assert sum(stage.shuffled for stage in stages) == n_changed
