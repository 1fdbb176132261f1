"""Tests that a newly trained model is used by every downstream step."""

import json

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    reference_forward,
    read_stored_rows,
    load_valid_checkups,
)
from tests.test_training_jobs import read_model_json, expected_split_sizes
from vitalrisk.learning.settings import TrainingSettings
from vitalrisk.plans import end_to_end, experiments, releases, rollout, serving
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import read_output
from vitalrisk.spec import RISK_PROBABILITIES, VITALS

FAST_SETTINGS = TrainingSettings(max_epochs=5, learning_rate=0.01)
MODELS = {"previous", "current", "compact", "candidate"}


def collect_by_model_name(df):
    return {row.model_name: row for row in df.collect()}


def test_trained_model_is_compared_explained_exported_and_rolled_out(
    spark, small_dir, tmp_path
):
    model_kwargs = {"model_dir": str(tmp_path / "model")}
    scored_df = experiments.train_classifier(
        spark, small_dir, model_kwargs["model_dir"], FAST_SETTINGS
    )
    comparison = collect_by_model_name(
        releases.compare_models(spark, small_dir, **model_kwargs)
    )
    accuracy = scored_df.selectExpr("avg(int(label = prediction))").first()[0]
    assert comparison.keys() == MODELS and comparison[
        "candidate"
    ].accuracy == pytest.approx(accuracy)

    rescored_df = releases.predict_proba(spark, small_dir, **model_kwargs).join(
        scored_df, "record_id", "semi"
    )
    assert_same_rows(rescored_df, scored_df.select("record_id", *RISK_PROBABILITIES))
    importance_df = releases.permutation_importance(spark, small_dir, **model_kwargs)
    assert importance_df.first().baseline == pytest.approx(accuracy)
    assert releases.rank_importance(
        spark, small_dir, **model_kwargs
    ).count() == 4 * len(VITALS)
    mobile_df = releases.verify_model_export(spark, small_dir, **model_kwargs).where(
        "candidate = 'compact'"
    )
    quantized_df = releases.quantization_impact(spark, small_dir, **model_kwargs).where(
        "bits = 8"
    )
    assert_same_rows(
        mobile_df.select("n", "mismatches"), quantized_df.select("n", "mismatches")
    )
    drift_dfs = [
        serving.request_drift(spark, small_dir, **options)
        for options in ({}, model_kwargs)
    ]
    assert drift_dfs[0].intersect(drift_dfs[1]).isEmpty()

    changed_df = serving.rescore_requests(
        spark, small_dir, str(tmp_path / "out"), **model_kwargs
    )
    results_df = serving.request_results(Folder(spark, str(tmp_path / "out"))).read()
    assert {row.model_name for row in results_df.collect()} == {"candidate"}
    assert 0 < changed_df.count() < 0.2 * results_df.count()


def test_best_model_on_test_split_is_released(spark, small_dir, tmp_path):
    output_dir = str(tmp_path)
    rows = (
        rollout.train_compare_rollout(spark, small_dir, output_dir, FAST_SETTINGS)
        .sort("rank")
        .collect()
    )
    assert {row.model_name for row in rows} == MODELS
    assert rows == sorted(
        rows, key=lambda r: (-r.high_risk_recall, -r.accuracy, r.model_name)
    )
    assert [row.released for row in rows] == [True, False, False, False]

    ids, x, y = load_valid_checkups(small_dir)
    is_test = np.isin(
        ids, read_output(spark, output_dir, "test_scores").toPandas().record_id
    )
    request_vitals = {
        row["request_id"]: row["vitals"]
        for row in read_stored_rows(small_dir, "scoring_requests")
    }
    x_requests = np.array(
        [vitals for vitals in request_vitals.values() if len(vitals or ()) == 6],
        dtype=float,
    )
    x_requests = x_requests[np.isfinite(x_requests).all(axis=1)]
    registry = collect_by_model_name(
        read_output(spark, output_dir, "risk_models.parquet")
    )

    def predict(model_name, features):
        tensors = registry[model_name].asDict()
        return reference_forward(
            json.loads(tensors["scaler_json"]), tensors, features
        ).argmax(axis=1)

    current_preds = predict("current", x_requests)
    for row in rows:
        correct = predict(row.model_name, x[is_test]) == y[is_test]
        preds = predict(row.model_name, x_requests)
        assert row.n_test == is_test.sum() == expected_split_sizes(len(y))["test"]
        assert row[2:4] == pytest.approx(
            (correct.mean(), correct[y[is_test] == 2].mean())
        )
        assert row[6:] == (
            len(preds),
            (preds == 2).sum(),
            (preds != current_preds).sum(),
            (preds > current_preds).sum(),
        )
    counts_df = (
        read_output(spark, output_dir, "request_results").groupBy("model_name").count()
    )
    assert counts_df.collect() == [(rows[0].model_name, len(x_requests))]
    assert read_output(spark, output_dir, "feature_importance").count() == len(VITALS)


@pytest.mark.parametrize("bits", [8, 2])
def test_mobile_model_is_verified_from_exported_files(spark, small_dir, tmp_path, bits):
    result_df = rollout.train_verify_phone_copy(
        spark, small_dir, str(tmp_path), FAST_SETTINGS, phone_bits=bits
    )
    ids, x, _ = load_valid_checkups(small_dir)
    result = result_df.toPandas().set_index("record_id").loc[ids]
    scaler, network = read_model_json(spark, tmp_path, "phone_model")
    for name in ("w1", "w2", "w3"):
        levels = np.array(network[name]["levels"])
        assert levels.dtype == int and np.abs(levels).max() == 2 ** (bits - 1) - 1
        network[name] = levels * network[name]["step"]
    expected = np.exp(reference_forward(scaler, network, x))
    np.testing.assert_allclose(np.stack(result.phone_probability), expected, atol=1e-12)
    assert np.abs(np.stack(result.probability) - expected).max() > 1e-5

    mismatches = result[result.mismatch & (result.split == "test")]
    written_mismatches = read_output(
        spark, str(tmp_path), "phone_mismatches"
    ).toPandas()
    assert sorted(written_mismatches.record_id) == sorted(mismatches.index)
    assert set(result.verified) == {mismatches.empty}
    assert result.mismatch.mean() <= 0.01 if bits == 8 else not mismatches.empty


def test_end_to_end_job_writes_mismatches_for_low_precision_mobile_model(
    spark, small_dir, tmp_path
):
    end_to_end.train_diagnose_score(
        spark, small_dir, str(tmp_path), FAST_SETTINGS, phone_bits=2
    )
    mismatches = read_output(spark, str(tmp_path), "phone_mismatches").collect()
    test_ids = {
        row.record_id
        for row in read_output(spark, str(tmp_path), "test_scores").collect()
    }
    assert mismatches and {row.record_id for row in mismatches} <= test_ids


def test_synthetic_model_only_partly_generalizes_to_recorded_checkups(
    spark, small_dir, tmp_path
):
    result = end_to_end.synthetic_model_validation(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    synthetic, recorded = (
        result[result.population == name] for name in ("synthetic", "recorded")
    )
    assert (synthetic.n == 720).all() and (synthetic.accuracy >= 0.99).all()
    _, x, y = load_valid_checkups(small_dir)
    probs = np.exp(reference_forward(*read_model_json(spark, tmp_path), x))
    correct = probs.argmax(axis=1) == y
    metrics = recorded[
        ["n", "accuracy", "high_risk_recall", "mean_confidence"]
    ].drop_duplicates()
    expected = [
        len(y),
        correct.mean(),
        correct[y == 2].mean(),
        probs.max(axis=1).mean(),
    ]
    np.testing.assert_allclose(metrics, [expected])
    assert 0.75 <= correct.mean() < 0.99 and correct[y == 2].mean() >= 0.4
    for name, rows in result.groupby("population"):
        assert sorted(rows["rank"]) == [1, 2, 3, 4, 5, 6] and rows.important.any()
        for table in (
            "report",
            "roc_areas",
            "confidence_histograms",
            "probability_boxes",
        ):
            assert not read_output(spark, str(tmp_path), f"{name}/{table}").isEmpty()
