"""Model evaluation queries over stored scores for the holdout checkups.

Unless noted otherwise, queries use only rows with a known label and a valid probability array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.operators import confidence, metrics, predictions, roc
from vitalrisk.operators.agreement import compute_agreement
from vitalrisk.operators.ranges import with_rank
from vitalrisk.operators.records import nullify_non_finite
from vitalrisk.runtime import materialize
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import HIGH_RISK, N_RISK_CLASSES, RISK_NAMES, VITALS

RECALL_TARGETS_PCT = (80, 90, 95, 99, 100)


def _read_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "holdout_scores")


def _read_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    return predictions.get_valid_outcomes(
        _read_scores(spark, input_dir), N_RISK_CLASSES
    )


def predicted_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every record's most probable class, or null if its probabilities are invalid."""
    predictions_df = predictions.with_prediction(
        _read_scores(spark, input_dir), N_RISK_CLASSES
    )
    return predictions_df.select("record_id", "prediction")


def prediction_confidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every record's prediction confidence and correctness, or null where undefined."""
    outcomes_df = predictions.with_outcome(
        _read_scores(spark, input_dir), N_RISK_CLASSES
    )
    return outcomes_df.select("record_id", "confidence", "correct")


def filter_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the correct, misclassified and true high-risk records, tagged by `selection`."""
    conditions = {
        "correct": F.col("correct"),
        "wrong": ~F.col("correct"),
        "true_high_risk": F.col("label") == HIGH_RISK,
    }
    selected_df = predictions.explode_by_condition(
        _read_outcomes(spark, input_dir), conditions
    )
    return selected_df.select(
        "selection", "record_id", "label", "prediction", "confidence"
    )


def one_vs_rest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reshape the scores into one binary one-vs-rest problem per class."""
    scores_df = predictions.class_scores(_read_scores(spark, input_dir), N_RISK_CLASSES)
    return scores_df.select("record_id", "class_id", "is_positive", "score")


def stack_probabilities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the class probabilities to long format, tagged with the true class."""
    stacked_df = predictions.stack_by_true_class(
        _read_scores(spark, input_dir), RISK_NAMES
    )
    return stacked_df.select(
        "record_id", "class_id", "label", "true_class", "probability"
    )


def prediction_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether the model and its on-device version predict the same class for every record."""
    device_df = read_table(spark, input_dir, "device_scores")
    agreement_df = compute_agreement(
        _read_scores(spark, input_dir),
        device_df,
        "record_id",
        "scored_at",
        N_RISK_CLASSES,
    )
    column_renames = {
        "n_only_first": "n_only_holdout",
        "n_only_second": "n_only_device",
    }
    return agreement_df.withColumnsRenamed(column_renames)


def evaluate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute log loss and accuracy, with the number of rows used and skipped."""
    outcomes_df = predictions.with_outcome(
        _read_scores(spark, input_dir), N_RISK_CLASSES
    )
    return metrics.quality(outcomes_df).select("n", "n_skipped", "log_loss", "accuracy")


def grade_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy and grade it for use in screening."""
    quality_df = metrics.quality(_read_outcomes(spark, input_dir))
    return quality_df.select("n", "n_correct", "accuracy", "grade")


def confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count records by true and predicted class."""
    return metrics.confusion(_read_outcomes(spark, input_dir), N_RISK_CLASSES)


def confusion_normalized(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the confusion matrix normalised by true class, so the diagonal is recall."""
    return metrics.with_share(confusion_matrix(spark, input_dir))


def classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class, with accuracy and averages."""
    return metrics.report(confusion_matrix(spark, input_dir), RISK_NAMES)


def roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC curve for each class."""
    return roc.compute_curves(
        roc.exact_steps(_read_scores(spark, input_dir), N_RISK_CLASSES), N_RISK_CLASSES
    )


def roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each class."""
    return roc.compute_class_auc(
        roc.exact_steps(_read_scores(spark, input_dir), N_RISK_CLASSES), N_RISK_CLASSES
    )


def roc_auc_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate each class's ROC AUC to within 0.002, without sorting the scores."""
    return roc.compute_class_auc(
        roc.approx_steps(_read_scores(spark, input_dir), N_RISK_CLASSES), N_RISK_CLASSES
    )


def roc_curve_thinned(spark: SparkSession, input_dir: str) -> DataFrame:
    """Downsample each class's ROC curve to 101 points for plotting, accurate to within 0.002."""
    return roc.downsample_curves(
        roc.approx_steps(_read_scores(spark, input_dir), N_RISK_CLASSES)
    )


def high_risk_threshold(
    spark: SparkSession, input_dir: str, targets_pct: Sequence[int] = RECALL_TARGETS_PCT
) -> DataFrame:
    """Find the alert threshold for each high-risk recall target, with its false positive cost."""
    scores_df = predictions.class_scores(_read_scores(spark, input_dir), N_RISK_CLASSES)
    high_risk_df = scores_df.where(F.col("class_id") == HIGH_RISK)
    return roc.recall_thresholds(high_risk_df, targets_pct).drop("class_id")


def confidence_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute confidence histograms for correct and incorrect predictions."""
    return confidence.confidence_histograms(
        _read_scores(spark, input_dir), N_RISK_CLASSES
    )


def calibration_bins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare mean predicted probability with observed frequency for each class and bin."""
    return confidence.compute_calibration(
        _read_scores(spark, input_dir), N_RISK_CLASSES
    )


def probability_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact box plot statistics of each class's probability, grouped by true class."""
    return confidence.probability_boxes(_read_scores(spark, input_dir), N_RISK_CLASSES)


def probability_profile_approx(
    spark: SparkSession, input_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles of each class's probability, grouped by true class."""
    sketches_df = confidence.probability_sketches(
        _read_scores(spark, input_dir), N_RISK_CLASSES, rank_error
    )
    return sketches_df.drop("mean")


def probability_density_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the density of each class's probability, grouped by true class, for violin plots."""
    return confidence.probability_densities(
        _read_scores(spark, input_dir), N_RISK_CLASSES
    )


def accuracy_by_clinic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute screening metrics per clinic. Records with an unknown clinic form one group."""
    clinics_df = read_table(spark, input_dir, "checkups", "clinic_id").select(
        "record_id", "clinic_id"
    )
    joined_df = _read_outcomes(spark, input_dir).join(clinics_df, "record_id", "left")
    return metrics.quality(joined_df, ["clinic_id"]).select(
        "clinic_id", *metrics.SCREENING_COLUMNS
    )


def missed_high_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the high-risk false negatives with their vitals.

    `review_rank` orders each clinic's records by ascending `p_high`, so the worst errors are first.
    """
    missed_df = _read_outcomes(spark, input_dir).where(
        f"label = {HIGH_RISK} AND NOT correct"
    )
    missed_df = missed_df.selectExpr(
        "record_id", "prediction", f"probability[{HIGH_RISK}] AS p_high"
    )
    checkups_df = read_table(spark, input_dir, "checkups", "clinic_id")
    checkups_df = checkups_df.select("record_id", "clinic_id", *VITALS)
    joined_df = materialize(
        nullify_non_finite(missed_df.join(checkups_df, "record_id", "left"), VITALS)
    )
    ranked_df = with_rank(
        joined_df, ["clinic_id"], ["p_high", "record_id"], "review_rank"
    )
    return ranked_df.select(
        "record_id", "clinic_id", "prediction", "p_high", "review_rank", *VITALS
    )
