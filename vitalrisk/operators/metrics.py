"""Accuracy, loss and per-class reports, aggregated from prediction outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalrisk.functions.probabilities import grade
from vitalrisk.functions.values import name_at
from vitalrisk.runtime import create_local_df
from vitalrisk.spec import HIGH_RISK

SCREENING_COLUMNS = ("n", "accuracy", "grade", "n_high", "high_risk_recall")


def aggregate_outcomes(outcomes: DataFrame, *by: Column) -> DataFrame:
    """Group by outcome and compute the row count, mean cross-entropy and mean confidence."""
    return outcomes.groupBy("label", "prediction", "correct", *by).agg(
        F.count("*").alias("rows"),
        F.avg("cross_entropy").alias("cross_entropy"),
        F.avg("confidence").alias("confidence"),
    )


def quality(
    outcomes: DataFrame,
    by: Sequence[str] = (),
    high_risk: int = HIGH_RISK,
    weight: str = "1L",
) -> DataFrame:
    """Compute per-group metrics for a batch or streaming DataFrame, weighting rows by `weight`.

    `n` counts the rows with an outcome and `n_skipped` those without. `accuracy`, `grade`,
    `log_loss`, `mean_confidence` and `high_risk_recall` are null when no rows contribute to them.
    """

    def weighted_count(condition: str) -> Column:
        return F.expr(f"coalesce(sum(if({condition}, {weight}, 0L)), 0L)")

    n = weighted_count("correct IS NOT NULL")
    n_high = weighted_count(f"correct IS NOT NULL AND label = {high_risk}")
    accuracy = F.try_divide(weighted_count("correct"), n)
    valid_confidence = "if(correct IS NULL, NULL, confidence)"
    return outcomes.groupBy(*by).agg(
        n.alias("n"),
        weighted_count("correct IS NULL").alias("n_skipped"),
        weighted_count("correct").alias("n_correct"),
        accuracy.alias("accuracy"),
        grade(accuracy).alias("grade"),
        F.try_divide(F.expr(f"sum({weight} * cross_entropy)"), n).alias("log_loss"),
        F.try_divide(F.expr(f"sum({weight} * {valid_confidence})"), n).alias(
            "mean_confidence"
        ),
        n_high.alias("n_high"),
        F.try_divide(weighted_count(f"correct AND label = {high_risk}"), n_high).alias(
            "high_risk_recall"
        ),
    )


def rank_models(outcomes: DataFrame) -> DataFrame:
    """Compute `quality` per `model_name` and add a `rank` by high-risk recall, accuracy and name."""
    # An unpartitioned window is safe here because there is only one row per model.
    window = Window.orderBy(
        F.desc("high_risk_recall"), F.desc("accuracy"), "model_name"
    )
    model_metrics = quality(outcomes, ["model_name"]).fillna(0.0, "high_risk_recall")
    return model_metrics.withColumn("rank", F.row_number().over(window))


def confusion(outcomes: DataFrame, n_classes: int, weight: str = "1") -> DataFrame:
    """Build a confusion matrix with `n` per true `label` and `prediction`, including zero counts."""
    zeros = [(*cell, 0) for cell in product(range(n_classes), repeat=2)]
    grid = create_local_df(
        outcomes.sparkSession, zeros, "label int, prediction int, n int"
    )
    cells = grid.union(outcomes.selectExpr("int(label)", "prediction", weight))
    return cells.groupBy("label", "prediction").agg(F.sum("n").alias("n"))


def with_share(confusion_df: DataFrame) -> DataFrame:
    """Add each confusion matrix cell's `share` of its true class, so the diagonal is recall."""
    class_total = F.sum("n").over(Window.partitionBy("label"))
    return confusion_df.withColumn("share", F.try_divide("n", class_total))


def class_metrics(confusion_df: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Compute per-class `support`, `precision`, `recall` and `f1` from a confusion matrix.

    Metrics with a zero denominator are reported as 0.
    """
    class_counts = confusion_df.selectExpr(
        "stack(2, label, n, 0L, if(label = prediction, n, 0L), prediction, 0L, n, 0L) "
        "AS (label, actual, predicted, hits)"
    )
    return class_counts.groupBy("label").agg(
        name_at(class_names, "label").alias("name"),
        F.expr("sum(actual) AS support"),
        F.expr(f"{_safe_divide('sum(hits)', 'sum(predicted)')} AS precision"),
        F.expr(f"{_safe_divide('sum(hits)', 'sum(actual)')} AS recall"),
        F.expr(f"{_safe_divide('2 * sum(hits)', 'sum(actual + predicted)')} AS f1"),
    )


def report(confusion_df: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Build a classification report.

    Returns one row per class, then `accuracy` (stored in `f1`), `macro avg` and `weighted avg`.
    """
    metrics = ("precision", "recall", "f1")
    weighted_avgs = [
        _safe_divide(f"sum({name} * support)", "sum(support)") for name in metrics
    ]
    summaries = {
        "accuracy": ["double(NULL)", "double(NULL)", weighted_avgs[1]],
        "macro avg": [f"avg({name})" for name in metrics],
        "weighted avg": weighted_avgs,
    }
    summary_rows = [
        f"struct(int(NULL) AS label, '{name}' AS name, {precision} AS precision, "
        f"{recall} AS recall, {f1} AS f1, sum(support) AS support)"
        for name, (precision, recall, f1) in summaries.items()
    ]
    class_rows = (
        "sort_array(collect_list(struct(label, name, precision, recall, f1, support)))"
    )
    report_rows = F.expr(
        f"concat({class_rows}, array({', '.join(summary_rows)})) AS lines"
    )
    return (
        class_metrics(confusion_df, class_names)
        .agg(report_rows)
        .select(F.inline("lines"))
        .drop("label")
    )


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
