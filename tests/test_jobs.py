"""Tests for batch job outputs and rerun behavior."""

import json
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_same_rows,
    at,
    read_stored_rows,
    load_valid_checkups,
    write_rows,
)
from vitalrisk.operators.records import rejected_rows, usable_rows
from vitalrisk.plans import ingestion, preparation, profiles, releases, serving
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import current_version, read_output
from vitalrisk.sources.tables import merged_checkups, read_table
from vitalrisk.spec import CHECKUPS, VITALS

# All patients and uploads in this file are synthetic test data.
CHECKUP = dict(zip(VITALS, (27, 113, 74, 5.8, 36.7, 77)), record_id=1, risk_level=0)


def upload(upload_id, record_id, minute, age):
    return {
        "upload_id": upload_id,
        "record_id": record_id,
        "sent_at": at(minute),
        "payload": f"{age},120,80,6.0,37.0,80,1",
    }


def test_scaler_and_class_weights_are_fit_on_training_split(
    spark, awkward_dir, tmp_path
):
    output_dir, (ids, x, y) = str(tmp_path), load_valid_checkups(awkward_dir)
    prepared = preparation.prepare_training_data(
        spark, awkward_dir, output_dir
    ).toPandas()
    assert len(prepared) == len(ids)
    prepared = prepared.set_index("record_id").loc[ids]
    is_train = (prepared.split == "train").to_numpy()
    expected = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)
    np.testing.assert_allclose(np.stack(prepared.features), expected, atol=1e-12)
    weights = is_train.sum() / (3 * np.bincount(y[is_train]))
    np.testing.assert_allclose(prepared.weight, np.where(is_train, weights[y], NAN))

    counts = Counter(prepared.split)
    assert read_output(spark, output_dir, "prepared/split=val").count() == counts["val"]
    sizes_df = read_output(spark, output_dir, "split_sizes").select("split", "n")
    assert_same_rows(sizes_df, [*counts.items(), ("other", 0), ("total", len(ids))])
    weights_df = read_output(spark, output_dir, "class_weights").select(
        "label", "weight"
    )
    assert_same_rows(weights_df, enumerate(weights.tolist()))
    scaler = current_version(spark, output_dir).read_json("scaler.json")
    np.testing.assert_allclose(scaler["mean"], x[is_train].mean(axis=0))


def test_invalid_checkups_are_quarantined_with_first_failure_reason(spark, tmp_path):
    overrides = [
        {"record_id": 0, "age": None, "risk_level": 9},
        {"record_id": 1, "body_temp": NAN},
        {"record_id": 2, "risk_level": None},
        {"record_id": 3, "risk_level": -1},
    ]
    write_rows(tmp_path, "checkups", [CHECKUP | override for override in overrides])
    assert preparation.prepare_training_data(
        spark, str(tmp_path), str(tmp_path / "out")
    ).isEmpty()
    reasons = ["unusable_age", "unusable_body_temp", "missing_label", "unknown_label"]
    quarantine_df = read_output(spark, str(tmp_path / "out"), "quarantine")
    assert_same_rows(quarantine_df.select("record_id", "reason"), enumerate(reasons))


def test_nan_omitted_from_parquet_statistics_is_quarantined(spark, tmp_path):
    write_rows(
        tmp_path, "checkups", [CHECKUP, CHECKUP | {"record_id": 2, "body_temp": NAN}]
    )
    checkups_df = read_table(spark, str(tmp_path), "checkups")
    assert [row.record_id for row in usable_rows(checkups_df, CHECKUPS).collect()] == [
        1
    ]
    assert [
        row.record_id for row in rejected_rows(checkups_df, CHECKUPS).collect()
    ] == [2]


def test_export_scaler_overwrites_single_json_file(
    spark, small_dir, awkward_dir, tmp_path
):
    for data_dir in (small_dir, awkward_dir):
        preparation.export_scaler(spark, data_dir, str(tmp_path))
    scaler = json.loads((tmp_path / "scaler.json").read_text())
    assert list(scaler) == ["mean", "scale", "feature_names", "note"]
    np.testing.assert_allclose(
        scaler["scale"], load_valid_checkups(awkward_dir)[1].std(axis=0)
    )


def test_rerun_overwrites_all_outputs(spark, small_dir, awkward_dir, tmp_path):
    for data_dir in (small_dir, awkward_dir):
        profiles.profile_cohort(spark, data_dir, str(tmp_path))
    queries = {
        "class_counts": profiles.class_counts,
        "feature_stats": profiles.describe_features,
        "feature_boxes": profiles.feature_box_stats,
        "feature_densities": profiles.feature_density,
        "correlations": profiles.correlation_matrix,
    }
    for name, query in queries.items():
        assert_same_rows(
            read_output(spark, str(tmp_path), name), query(spark, awkward_dir)
        )


@pytest.mark.parametrize("job", [profiles.profile_cohort, releases.predict_proba])
def test_missing_and_non_numeric_columns_raise_clear_error(
    spark, small_dir, model_rows, tmp_path, job
):
    write_rows(tmp_path, "risk_models", model_rows)
    checkups_df = read_table(spark, small_dir, "checkups")
    invalid_df = checkups_df.drop("age").withColumn("risk_level", F.lit("high"))
    invalid_df.write.parquet(str(tmp_path / "checkups.parquet"))
    with pytest.raises(
        ValueError, match="age is missing; risk_level is string, not numeric"
    ):
        job(spark, str(tmp_path))


def test_empty_directory_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "checkups.parquet").mkdir()
    assert read_table(spark, str(tmp_path), "checkups").isEmpty()


def test_accepts_any_numeric_column_type(spark, small_dir, tmp_path):
    checkups_df = read_table(spark, small_dir, "checkups").drop("clinic_id")
    types = {"age": "decimal(9, 1)", "heart_rate": "bigint", "risk_level": "double"}
    cast_df = checkups_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )
    cast_df.write.parquet(str(tmp_path / "checkups.parquet"))
    assert_same_rows(
        *(profiles.profile_cohort(spark, d) for d in (str(tmp_path), small_dir))
    )


def test_requests_are_scored_or_quarantined_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        serving.score_records(spark, awkward_dir, str(tmp_path))
    scored, unscorable = (
        read_output(spark, str(tmp_path), name).collect()
        for name in ("scored_requests", "unscorable_requests")
    )
    get_fields = itemgetter("request_id", "name", "note")
    expected = set(map(get_fields, read_stored_rows(awkward_dir, "scoring_requests")))
    assert_same_rows(map(get_fields, scored + unscorable), expected)
    reasons = {row.reason for row in unscorable}
    assert reasons == {"missing_vitals", "wrong_length", "unusable_vital"}


def test_evaluation_writes_diagnostics(spark, small_dir, tmp_path):
    releases.evaluate_saved_model(
        spark, small_dir, str(tmp_path), model_name="previous"
    )
    counts = {
        "scores": len(load_valid_checkups(small_dir)[0]),
        "confusion": 9,
        "confusion_normalized": 9,
    }
    counts |= {
        "report": 6,
        "roc_areas": 3,
        "confidence_histograms": 60,
        "probability_boxes": 9,
    }
    assert {
        name: read_output(spark, str(tmp_path), name).count() for name in counts
    } == counts
    assert (
        read_output(spark, str(tmp_path), "roc_curves")
        .where("fpr = 1 AND tpr = 1")
        .count()
        == 3
    )


def test_mismatched_export_fails_verification_and_writes_mismatches(
    spark, small_dir, tmp_path
):
    result_df = releases.verify_model_export(
        spark, small_dir, str(tmp_path), phone_copy="previous"
    )
    previous, reloaded = result_df.sort("candidate").collect()
    assert reloaded.verified and not previous.verified
    mismatches = read_output(spark, str(tmp_path), "mismatches").collect()
    assert len(mismatches) == previous.mismatches
    assert (
        sum(row.original_prediction == 2 for row in mismatches)
        == previous.high_risk_lost
        > 0
    )


def test_rescoring_is_idempotent(spark, awkward_dir, tmp_path):
    results_table = serving.request_results(Folder(spark, str(tmp_path)))
    changed_df = serving.rescore_requests(spark, awkward_dir, str(tmp_path))
    stored_df = results_table.read()
    scored_df = serving.score_records(spark, awkward_dir).where("scorable")
    assert_same_rows(
        stored_df.select("request_id", "model_name", "prediction"),
        scored_df.selectExpr("request_id", "'current'", "prediction"),
    )
    assert_same_rows(
        serving.rescore_requests(spark, awkward_dir, str(tmp_path)), changed_df
    )
    assert_same_rows(results_table.read(), stored_df)


def test_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = ingestion.merge_uploads(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        ingestion.merge_uploads(spark, awkward_dir, str(tmp_path)), first_run_df
    )
    rejected_df = ingestion.ingest_uploads(spark, awkward_dir).where("status != 'ok'")
    quarantine_df = read_output(spark, str(tmp_path), "quarantine")
    assert_same_rows(
        *(df.select("upload_id", "status") for df in (quarantine_df, rejected_df))
    )


def test_incremental_merge_upserts_only_newer_versions(spark, tmp_path):
    def run_merge(*uploads):
        write_rows(tmp_path, "checkup_uploads", uploads)
        merged_df = ingestion.merge_uploads(spark, str(tmp_path), str(tmp_path / "out"))
        return merged_df.select("record_id", "action", "upload_id", "age")

    write_rows(tmp_path, "checkups", [CHECKUP, CHECKUP | {"record_id": 2}])
    run_merge(upload(10, 1, minute=5, age=30), upload(11, 3, minute=5, age=31))
    assert_same_rows(
        run_merge(upload(12, 1, minute=4, age=40), upload(13, 3, minute=5, age=41)),
        [(1, "updated", 10, 30), (2, "kept", None, 27), (3, "inserted", 13, 41)],
    )


def test_rerun_ingests_new_rows_from_both_sources(
    spark, small_dir, model_rows, tmp_path
):
    write_rows(tmp_path, "risk_models", model_rows)
    for step in (2, 1):
        for name in ("checkups", "checkup_uploads"):
            write_rows(tmp_path, name, read_stored_rows(small_dir, name)[::step])
        ingestion.merge_uploads(spark, str(tmp_path), str(tmp_path / "grown"))
    ingestion.merge_uploads(spark, small_dir, str(tmp_path / "at once"))
    tables = (
        merged_checkups(Folder(spark, tmp_path / name)) for name in ("grown", "at once")
    )
    assert_same_rows(*(table.read() for table in tables))


def test_downstream_jobs_read_merged_table(spark, small_dir, tmp_path):
    clinics_df = ingestion.merge_and_reevaluate(spark, small_dir, str(tmp_path))
    merged_df = read_table(spark, str(tmp_path), "checkups")
    assert merged_df.dtypes == read_table(spark, small_dir, "checkups").dtypes
    assert_same_rows(
        merged_df.groupBy("clinic_id").count(), clinics_df.select("clinic_id", "n")
    )
    overview_df = read_output(spark, str(tmp_path), "overview")
    assert_same_rows(profiles.profile_cohort(spark, str(tmp_path)), overview_df)
