import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    reference_forward,
    read_stored_rows,
    load_valid_checkups,
    write_rows,
)
from vitalrisk.learning.settings import TrainingSettings
from vitalrisk.learning.training import TrainingSet
from vitalrisk.plans import end_to_end, experiments, serving
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import current_version, read_output
from vitalrisk.spec import RISK_NAMES, RISK_PROBABILITIES, TableSpec

STUDY_TABLES = [
    *(
        "class_counts",
        "feature_stats",
        "feature_boxes",
        "feature_densities",
        "correlations",
    ),
    *("history", "test_scores", "report", "confusion", "confusion_normalized"),
    *("roc_curves", "roc_areas", "summary"),
]


def read_model_json(spark, output_dir: Path, model_subdir: str = "model") -> list[dict]:
    folder = Path(current_version(spark, str(output_dir)).path) / model_subdir
    return [
        json.loads((folder / f"{name}.json").read_text())
        for name in ("scaler", "network")
    ]


def expected_split_sizes(n: int) -> dict[str, int]:
    test = math.ceil(n / 5)
    val = math.ceil((n - test) / 8)
    return {"train": n - test - val, "val": val, "test": test}


def assert_screening_quality(predictions):
    assert (predictions.prediction == predictions.label).mean() >= 0.85
    assert (predictions[predictions.label == 2].prediction == 2).mean() >= 0.7


def test_exported_artifacts_reproduce_test_metrics(spark, small_dir, tmp_path):
    summary = end_to_end.train_evaluate_export(spark, small_dir, str(tmp_path)).first()
    ids, x, y = load_valid_checkups(small_dir)
    assert (summary.n, summary.n_rejected) == (len(y), 2500 - len(y))
    assert [summary.n_train, summary.n_val, summary.n_test] == list(
        expected_split_sizes(len(y)).values()
    )
    assert summary.grade == "GOOD" and summary.high_risk_recall >= 0.7

    tables = {
        name: read_output(spark, str(tmp_path), name).toPandas()
        for name in STUDY_TABLES
    }
    assert all(len(table) for table in tables.values())
    assert 13 <= summary.epochs_run == len(tables["history"]) <= 80
    assert summary.best_val_accuracy == tables["history"].val_accuracy.max()

    scaler, network = read_model_json(spark, tmp_path)
    is_test = np.isin(ids, tables["test_scores"].record_id)
    log_p = reference_forward(scaler, network, x[is_test])
    labels = y[is_test]
    true_class_probs = np.exp(log_p[np.arange(len(labels)), labels]).clip(
        1e-7, 1 - 1e-7
    )
    penalty = 0.001 * sum(np.square(network[name]).sum() for name in ("w1", "w2"))
    assert summary.test_loss == pytest.approx(penalty - np.log(true_class_probs).mean())
    assert summary.test_accuracy == pytest.approx(
        (log_p.argmax(axis=1) == labels).mean()
    )


def test_end_to_end_job_handles_edge_case_rows(spark, awkward_dir, tmp_path):
    settings = TrainingSettings(max_epochs=3)
    new_scores = end_to_end.train_diagnose_score(
        spark, awkward_dir, str(tmp_path), settings
    )
    stored_model_scores = serving.score_records(spark, awkward_dir)
    assert_same_rows(
        *(
            df.select("request_id", "scorable")
            for df in (new_scores, stored_model_scores)
        )
    )
    assert new_scores.where(
        "scorable != (abs(p_low + p_moderate + p_high - 1) < 1e-12)"
    ).isEmpty()
    n_rejected = len(read_stored_rows(awkward_dir, "checkups")) - len(
        load_valid_checkups(awkward_dir)[0]
    )
    assert read_output(spark, str(tmp_path), "quarantine").count() == n_rejected


def test_end_to_end_job_supports_custom_schema(spark, tmp_path):
    visits = spark.range(1000).selectExpr(
        "concat('visit ', id) AS `visit id`",
        "if(id % 50 = 0, NULL, 60 + 20 * (id % 2) + id % 7) AS `weight (kg)`",
        "int(id % 11) AS pulse",
        "id % 2 AS outcome",
    )
    spec = TableSpec(
        "visit id", ("weight (kg)", "pulse"), "outcome", ("well", "unwell")
    )
    settings = TrainingSettings(max_epochs=5, learning_rate=0.01)
    study = end_to_end.run_study(visits, spec, Folder(spark, str(tmp_path)), settings)
    summary = study.tables["summary"].first()
    assert (summary.n, summary.n_rejected, summary.n_test) == (980, 20, 196)
    assert summary.test_accuracy == summary.high_risk_recall == 1


def test_failed_job_publishes_no_output(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="no usable training rows"):
        end_to_end.train_evaluate_export(spark, empty_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        current_version(spark, str(tmp_path))


def test_new_model_mostly_agrees_with_stored_model(spark, small_dir, tmp_path):
    result = end_to_end.train_diagnose_score(spark, small_dir, str(tmp_path))
    new_scores = result.toPandas()
    joined = new_scores.merge(
        serving.score_records(spark, small_dir).toPandas(), on="request_id"
    )
    assert len(joined) == len(new_scores) == new_scores.request_id.nunique()
    assert (joined.prediction_x == joined.prediction_y)[
        joined.scorable_y
    ].mean() >= 0.85
    serving_scores = serving.score_records(
        spark, small_dir, model_dir=str(tmp_path)
    ).drop("name")
    assert_same_rows(serving_scores, result)
    for name in [
        *STUDY_TABLES,
        "confidence_histograms",
        "probability_boxes",
        "feature_importance",
    ]:
        assert not read_output(spark, str(tmp_path), name).isEmpty()


def test_default_synthetic_cohort_is_classified_perfectly(spark, tmp_path):
    expected = [
        (c, name, 280, 40, 80, 1.0, 1.0, 1.0, 1.0) for c, name in enumerate(RISK_NAMES)
    ]
    assert_same_rows(
        end_to_end.study_synthetic_cohort(spark, output_dir=str(tmp_path)), expected
    )
    # The baseline's three demo records: a low-, a moderate- and a high-risk patient.
    patients = [
        [22, 110, 72, 6.8, 36.9, 68],
        [34, 132, 85, 8.9, 37.8, 88],
        [46, 158, 100, 12.5, 39.1, 105],
    ]
    log_p = reference_forward(*read_model_json(spark, tmp_path), np.array(patients))
    assert log_p.argmax(axis=1).tolist() == [0, 1, 2]


def test_synthetic_cohort_size_scales_with_checkup_count(spark, small_dir):
    for row in end_to_end.synthetic_cohort_run(spark, small_dir).collect():
        assert (row.n_train, row.n_val, row.n_test, row.weight) == (840, 120, 240, 1)
        assert min(row.precision, row.recall, row.auc) >= 0.99


def test_returned_probabilities_match_saved_model(spark, small_dir, tmp_path):
    ids, x, y = load_valid_checkups(small_dir)
    result = experiments.train_classifier(spark, small_dir, str(tmp_path)).toPandas()
    result = result.set_index("record_id").loc[ids]
    scaler, network = read_model_json(spark, tmp_path)
    expected = np.exp(reference_forward(scaler, network, x))
    np.testing.assert_allclose(result[list(RISK_PROBABILITIES)], expected, atol=1e-12)
    np.testing.assert_allclose(scaler["scale"], x[result.split == "train"].std(axis=0))
    assert Counter(result.split) == expected_split_sizes(len(y))
    assert_screening_quality(result[result.split == "test"])


def test_history_follows_lr_schedule_and_early_stopping(spark, small_dir):
    history = experiments.training_history(spark, small_dir).collect()
    lr, best_loss, plateau_epochs = 0.001, math.inf, 0
    for epoch, row in enumerate(history, 1):
        assert (row.epoch, row.lr) == (epoch, lr)
        best_loss, plateau_epochs = (
            (row.val_loss, 0)
            if row.val_loss < best_loss - 1e-4
            else (best_loss, plateau_epochs + 1)
        )
        if plateau_epochs == 6:
            lr, plateau_epochs = lr / 2, 0
        epochs_since_best = (
            epoch - 1 - np.argmin([entry.val_loss for entry in history[:epoch]])
        )
        assert (epochs_since_best == 12 or epoch == 80) == (epoch == len(history))
    assert history[-1].loss < history[0].loss and history[-1].lr < 0.001


@pytest.fixture
def every_run_ends_by_its_schedule(monkeypatch):
    fits, original_fit = [], TrainingSet.fit

    def fit_spy(*args):
        fits.append(fit := original_fit(*args))
        return fit

    monkeypatch.setattr(TrainingSet, "fit", fit_spy)
    yield
    assert fits
    for fit in fits:
        losses = [getattr(epoch, fit.settings.schedule.monitor) for epoch in fit.epochs]
        assert len(losses) in (80, np.argmin(losses) + 13)


@pytest.mark.usefixtures("every_run_ends_by_its_schedule")
def test_baseline_report(spark, small_dir):
    report = {
        r.name: r
        for r in experiments.baseline_classifier_report(spark, small_dir).collect()
    }
    assert (
        report["accuracy"].support
        == expected_split_sizes(len(load_valid_checkups(small_dir)[0]))["test"]
    )
    assert report["accuracy"].f1 >= 0.85 and report["High Risk"].recall >= 0.6


@pytest.mark.usefixtures("every_run_ends_by_its_schedule")
def test_tuning_tests_and_saves_only_the_best_trial(spark, small_dir, tmp_path):
    trials = (
        experiments.tune_classifier(spark, small_dir, str(tmp_path))
        .sort("val_loss")
        .collect()
    )
    assert len({(trial.learning_rate, trial.weighted) for trial in trials}) == 4
    assert [trial.chosen for trial in trials] == [True, False, False, False]
    assert trials[0].test_accuracy >= 0.85
    assert [trial.test_accuracy for trial in trials[1:]] == [None] * 3
    assert all(trial.val_accuracy >= 0.7 for trial in trials)
    saved_settings = (current_version(spark, str(tmp_path)) / "model").read_json(
        "settings.json"
    )
    assert (
        saved_settings["learning_rate"],
        saved_settings["class_weighted"],
    ) == trials[0][:2]


@pytest.mark.usefixtures("every_run_ends_by_its_schedule")
def test_cross_validation_predicts_every_record_once(spark, small_dir, tmp_path):
    result = experiments.cross_validate_classifier(
        spark, small_dir, str(tmp_path)
    ).toPandas()
    assert sorted(result.record_id) == sorted(load_valid_checkups(small_dir)[0])
    assert_screening_quality(result)
    accuracies = (result.prediction == result.label).groupby(result.fold).mean()
    fold_metrics = read_output(spark, str(tmp_path), "fold_quality").select(
        "fold", "accuracy"
    )
    assert_same_rows(fold_metrics, accuracies.items())


def test_held_out_fold_does_not_leak_into_training(spark, awkward_dir, tmp_path):
    settings = TrainingSettings(max_epochs=2)
    before = experiments.cross_validate_classifier(
        spark, awkward_dir, settings=settings
    )
    modified_ids = [row.record_id for row in before.where("fold = 0").take(10)]
    checkups = read_stored_rows(awkward_dir, "checkups")
    modified_checkups = [
        row | {"age": 500} if row["record_id"] in modified_ids else row
        for row in checkups
    ]
    write_rows(tmp_path, "checkups", modified_checkups)
    after = experiments.cross_validate_classifier(
        spark, str(tmp_path), settings=settings
    )
    diff_rows = after.exceptAll(before).collect()
    assert {row.record_id for row in diff_rows if row.fold == 0} == set(modified_ids)
    assert {row.fold for row in diff_rows} == {0, 1, 2}


def test_training_supports_wide_table_with_ten_classes(spark, tmp_path):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(10, 64))
    rows = [
        {
            "vec_id": i,
            "label": i % 10,
            "embedding": rng.normal(centroids[i % 10]).tolist(),
        }
        for i in range(1000)
    ]
    invalid_rows = [
        {"vec_id": -1, "label": 1},
        {"vec_id": -2, "label": 1, "embedding": [1.0]},
    ]
    write_rows(
        tmp_path,
        "embeddings",
        [*rows, *invalid_rows, rows[0] | {"vec_id": -3, "label": None}],
    )
    settings = TrainingSettings(max_epochs=8, learning_rate=0.01)
    report = experiments.train_any_table(
        spark, str(tmp_path), settings=settings
    ).collect()
    assert [row.support for row in report] == [20] * 10 + [200] * 3
    assert report[10].name == "accuracy" and report[10].f1 >= 0.95


def test_resumed_run_matches_uninterrupted_run(spark, small_dir, tmp_path):
    history = experiments.resume_training(spark, small_dir, str(tmp_path))
    uninterrupted, resumed = (
        history.where(history.run == run).drop("run") for run in ("straight", "resumed")
    )
    assert [(row.epoch, row.lr) for row in resumed.collect()] == [
        (e, 0.001) for e in range(1, 7)
    ]
    assert_same_rows(resumed, uninterrupted)
    models = [
        read_model_json(spark, tmp_path, f"{run}/model")
        for run in ("straight", "resumed")
    ]
    assert models[0] == models[1]
