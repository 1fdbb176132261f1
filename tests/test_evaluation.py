import json
import math

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    reference_forward,
    setting,
    load_valid_checkups,
)
from vitalrisk.operators import confidence, importance, metrics, roc, scoring
from vitalrisk.operators.predictions import get_valid_outcomes
from vitalrisk.operators.shuffling import permute
from vitalrisk.plans import holdout, releases, reports
from vitalrisk.plans.inputs import usable_checkups
from vitalrisk.runtime import materialize, create_local_df
from vitalrisk.sources.cohort import draw_cohort
from vitalrisk.sources.files import Folder
from vitalrisk.sources.models import load_stored_model
from vitalrisk.spec import CHECKUPS, RISK_NAMES, VITALS

SCHEMA = "label int, probability array<double>"
TEN_ROWS = [
    (0, [0.8, 0.1, 0.1]),
    (0, [0.6, 0.3, 0.1]),
    (0, [0.4, 0.4, 0.2]),
    (0, [0.3, 0.5, 0.2]),
    (1, [0.2, 0.7, 0.1]),
    (1, [0.4, 0.4, 0.2]),
    (1, [0.1, 0.6, 0.3]),
    (2, [0.1, 0.1, 0.8]),
    (2, [0.1, 0.5, 0.4]),
    (2, [0.5, 0.3, 0.2]),
]
# Transforms that map a signal to scores that a fixed threshold grid would not separate.
SCORE_DISTRIBUTIONS = {
    "spread": lambda signal: 1 / (1 + np.exp(-signal)),
    "piled at both ends": lambda signal: 1 / (1 + np.exp(-40 * signal)),
    "squeezed": lambda signal: 0.3 + 1e-9 * signal,
    "tiny": lambda signal: 1e-200 * np.exp(signal),
    "partly squeezed": lambda signal: np.where(
        signal < 1, 0.3 + 1e-9 * signal, 0.5 + signal / 20
    ),
    "tied": lambda signal: np.round(1 / (1 + np.exp(-signal)), 1),
}


@pytest.fixture(scope="module")
def ten_rows(spark):
    return create_local_df(spark, TEN_ROWS, SCHEMA)


def test_classification_report_matches_known_values(ten_rows):
    report_df = metrics.report(
        metrics.confusion(get_valid_outcomes(ten_rows, 3), 3), RISK_NAMES
    )
    expected = [
        ("Low Risk", 0.6, 0.75, 0.666667, 4),
        ("Moderate Risk", 0.5, 0.666667, 0.571429, 3),
        ("High Risk", 1.0, 0.333333, 0.5, 3),
        ("accuracy", None, None, 0.6, 10),
        ("macro avg", 0.7, 0.583333, 0.579365, 10),
        ("weighted avg", 0.69, 0.6, 0.588095, 10),
    ]
    assert_same_rows(report_df, expected, tolerance=1e-5)
    quality = metrics.quality(get_valid_outcomes(ten_rows, 3)).first()
    assert (quality.grade, quality.log_loss) == (
        "POOR",
        pytest.approx(0.738690, abs=1e-6),
    )


@pytest.mark.parametrize(
    ("right", "grade"), [(17, "GOOD"), (16, "FAIR"), (15, "FAIR"), (14, "POOR")]
)
def test_grade_boundaries(spark, right, grade):
    scored_df = create_local_df(
        spark, [(int(i >= right), [1.0, 0.0]) for i in range(20)], SCHEMA
    )
    assert metrics.quality(get_valid_outcomes(scored_df, 2)).first().grade == grade


def test_full_roc_curve_and_auc_match_known_values(ten_rows):
    steps = roc.exact_steps(ten_rows, 3)
    curve_df = roc.compute_curves(steps, 3, drop_intermediate=False).where(
        "class_id = 2"
    )
    expected = [
        (None, 0, 0),
        (0.8, 0, 1),
        (0.4, 0, 2),
        (0.3, 1, 2),
        (0.2, 4, 3),
        (0.1, 7, 3),
    ]
    assert_same_rows(curve_df.select("threshold", "fp", "tp"), expected)
    expected_auc = [(0, 4, 6, 0.854167), (1, 3, 7, 0.880952), (2, 3, 7, 0.880952)]
    assert_same_rows(roc.compute_class_auc(steps, 3), expected_auc, tolerance=1e-5)


def test_equal_confidences_fall_in_the_middle_bin(spark):
    scored_df = create_local_df(spark, [(0, [1.0, 0.0, 0.0])] * 4, SCHEMA)
    bins = confidence.confidence_histograms(scored_df, 3).sort("bin").collect()
    assert [row.n for row in bins] == [0] * 15 + [4] + [0] * 14
    assert (bins[0].lo, bins[-1].hi) == (0.5, 1.5)


@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
def test_approx_roc_is_within_error_bound(spark, shape):
    rng = np.random.default_rng(5)
    labels = (rng.random(12_000) < 0.2).astype(int)
    positive_prob = SCORE_DISTRIBUTIONS[shape](rng.normal(1.5 * labels - 0.5))
    scores = np.column_stack([1 - positive_prob, positive_prob])
    scored_df = create_local_df(
        spark, list(zip(labels.tolist(), scores.tolist())), SCHEMA
    ).repartition(3)
    steps = roc.approx_steps(scored_df, 2)
    auc_df = roc.compute_class_auc(steps, 2).sort("class_id")
    curves = roc.downsample_curves(steps).toPandas()
    for class_id, row in enumerate(auc_df.collect()):
        pos = np.sort(scores[labels == class_id, class_id])
        neg = np.sort(scores[labels != class_id, class_id])
        doubled_ranks = np.searchsorted(neg, pos, "left") + np.searchsorted(
            neg, pos, "right"
        )
        assert (row.n_pos, row.n_neg) == (len(pos), len(neg))
        assert row.auc == pytest.approx(doubled_ranks.mean() / 2 / len(neg), abs=0.002)

        thresholds = np.unique(scores[:, class_id])
        tpr, fpr = (
            1 - np.searchsorted(subset, thresholds) / len(subset)
            for subset in (pos, neg)
        )
        curve = curves[curves.class_id == class_id].sort_values("i")
        assert (
            curve.i.tolist() == list(range(101)) and curve.tpr.is_monotonic_increasing
        )
        for point in curve.itertuples():
            lower, upper = (
                tpr[fpr <= point.fpr + shift].max(initial=0)
                for shift in (-0.002, 0.002)
            )
            assert lower - 0.002 <= point.tpr <= min(upper + 0.002, 1)


def test_downsampled_roc_curve_matches_known_values(ten_rows):
    curve_df = roc.downsample_curves(roc.exact_steps(ten_rows, 3), intervals=7).where(
        "class_id = 2"
    )
    assert [row.tpr for row in curve_df.sort("i").collect()] == pytest.approx(
        [2 / 3] * 4 + [1] * 4
    )


def test_auc_and_downsampled_curve_require_positives_and_negatives(spark, empty_dir):
    steps = roc.approx_steps(create_local_df(spark, TEN_ROWS[:4], SCHEMA), 3)
    assert_same_rows(
        roc.compute_class_auc(steps, 3),
        [(0, 4, 0, None), (1, 0, 4, None), (2, 0, 4, None)],
    )
    assert roc.downsample_curves(steps).isEmpty()
    assert holdout.roc_curve_thinned(spark, empty_dir).isEmpty()
    assert_same_rows(
        holdout.roc_auc_approx(spark, empty_dir), [(c, 0, 0, None) for c in range(3)]
    )


def test_approx_auc_is_close_to_exact_on_malformed_scores(spark, awkward_dir):
    exact_df, approx_df = (
        q(spark, awkward_dir) for q in (holdout.roc_auc, holdout.roc_auc_approx)
    )
    assert_same_rows(approx_df, exact_df, tolerance=0.002)


@pytest.mark.parametrize(
    "query", [holdout.roc_curve, holdout.roc_auc, holdout.high_risk_threshold]
)
def test_roc_is_independent_of_range_partition_count(spark, awkward_dir, query):
    with setting(spark, "spark.sql.shuffle.partitions", 200):
        many_ranges_df = query(spark, awkward_dir)
    assert_same_rows(many_ranges_df, query(spark, awkward_dir))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_importance_is_close_to_mean_over_all_permutations(
    spark, request, model_rows, tables
):
    data_dir = request.getfixturevalue(tables)
    _, x, y = load_valid_checkups(data_dir)
    models_by_name = {row["model_name"]: row for row in model_rows}

    def compute_accuracy(model, features):
        log_p = reference_forward(json.loads(model["scaler_json"]), model, features)
        return (log_p.argmax(axis=1) == y).mean()

    ranked_rows = (
        releases.rank_importance(spark, data_dir).sort("model_name", "rank").collect()
    )
    assert [row.rank for row in ranked_rows] == [1, 2, 3, 4, 5, 6] * 3
    for row in ranked_rows:
        model, feature_mask = (
            models_by_name[row.model_name],
            np.array(VITALS) == row.feature,
        )
        values, counts = np.unique(x[:, feature_mask], return_counts=True)
        accuracies = [
            compute_accuracy(model, np.where(feature_mask, value, x))
            for value in values
        ]
        mean = np.average(accuracies, weights=counts)
        assert row.baseline == pytest.approx(compute_accuracy(model, x))
        assert abs(row.accuracy_drop - (row.baseline - mean)) < 2 / math.sqrt(len(y))
        assert row.important == (row.accuracy_drop > 0.005)


def test_importance_matches_scoring_a_permuted_table(spark, medium_dir, empty_dir):
    permuted_df = permute(
        usable_checkups(spark, medium_dir), "record_id", "blood_glucose"
    )
    scored_df = scoring.score_labelled(
        permuted_df, load_stored_model(spark, medium_dir), CHECKUPS
    )
    actual = releases.permutation_importance(spark, medium_dir).where(
        "feature = 'blood_glucose'"
    )
    expected = metrics.quality(get_valid_outcomes(scored_df, 3)).select("n", "accuracy")
    assert_same_rows(actual.select("n", "permuted"), expected)
    assert releases.permutation_importance(spark, empty_dir).isEmpty()


def test_later_feature_ranks_first_on_ties(spark):
    rows = [("m", "a", 0.005), ("m", "b", -0.1), ("m", "c", 0.005), ("m", "d", 0.2)]
    drops_df = create_local_df(
        spark, rows, "model_name string, feature string, accuracy_drop double"
    )
    ranked_df = importance.rank_features(drops_df, "abcd").select(
        "feature", "rank", "important"
    )
    assert_same_rows(
        ranked_df, [("d", 1, True), ("c", 2, False), ("a", 3, False), ("b", 4, False)]
    )


def test_evaluation_prunes_collinear_roc_points_and_keeps_all_corners(
    spark, small_dir, tmp_path, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(reports, "materialize", materialize_spy)
    model = load_stored_model(spark, small_dir)
    folder = Folder(spark, str(tmp_path))
    tables = reports.write_evaluation(draw_cohort(spark, 2000), model, CHECKUPS, folder)
    scored = tables["scores"].toPandas()
    corners, expected_auc, n_steps = [], [], 0
    for c, scores in enumerate(np.stack(scored.probability).T):
        negated_thresholds, step_idx = np.unique(-scores, return_inverse=True)
        pos, neg = (
            np.bincount(step_idx, mask)
            for mask in (scored.label == c, scored.label != c)
        )
        tp, fp = pos.cumsum().astype(int), neg.cumsum().astype(int)
        is_corner = np.r_[True, (np.diff(pos) != 0)[1:] | (np.diff(neg) != 0)[1:], True]
        corners.append((c, None, 0, 0))
        corners += [
            (c, -float(negated_thresholds[i]), int(fp[i]), int(tp[i]))
            for i in np.flatnonzero(is_corner)
        ]
        expected_auc.append(
            (c, float(np.trapezoid(np.r_[0, tp], np.r_[0, fp]) / (tp[-1] * fp[-1])))
        )
        n_steps += negated_thresholds.size
    assert_same_rows(
        tables["roc_curves"].select("class_id", "threshold", "fp", "tp"), corners, 0
    )
    assert_same_rows(
        tables["roc_areas"].select("class_id", "auc"), expected_auc, tolerance=1e-14
    )
    (points_df,) = (df for df in materialized_dfs if "corner" in df.columns)
    assert points_df.count() < len(corners) + (n_steps - len(corners)) / 2
