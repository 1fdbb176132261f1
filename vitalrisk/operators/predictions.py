"""Row-level transformations of scored data with a `probability` array and usually a true `label`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrisk.functions.probabilities import (
    confidence,
    cross_entropy,
    is_valid_probability_array,
    argmax_class,
)
from vitalrisk.functions.values import is_valid_class, class_or_null, name_at


def with_prediction(scored: DataFrame, n_classes: int) -> DataFrame:
    """Add `prediction` and `confidence`; both are null if the probability array is invalid."""
    is_valid = is_valid_probability_array(n_classes)
    return scored.withColumns(
        {
            "prediction": F.when(is_valid, argmax_class()),
            "confidence": F.when(is_valid, confidence()),
        }
    )


def with_outcome(scored: DataFrame, n_classes: int) -> DataFrame:
    """Add the prediction columns, plus `correct` and `cross_entropy` where the label is valid."""
    predictions = with_prediction(scored, n_classes)
    outcomes = predictions.withColumn(
        "correct", F.col("prediction") == class_or_null("label", n_classes)
    )
    return outcomes.withColumn(
        "cross_entropy", F.when(F.isnotnull("correct"), cross_entropy())
    )


def get_valid_outcomes(scored: DataFrame, n_classes: int) -> DataFrame:
    """Keep rows with a valid label and probability array, and add the `with_outcome` columns."""
    return scored.where(
        is_valid_class("label", n_classes) & is_valid_probability_array(n_classes)
    ).withColumns(
        {
            "prediction": argmax_class(),
            "confidence": confidence(),
            "correct": argmax_class() == F.col("label"),
            "cross_entropy": cross_entropy(),
        }
    )


def explode_by_condition(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per matching condition, named in `selection`, in a single scan."""
    names = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return df.withColumn("selection", F.explode(names)).where("selection IS NOT NULL")


def class_scores(scored: DataFrame, n_classes: int) -> DataFrame:
    """Explode valid rows into one-vs-rest rows with `class_id`, `score` and `is_positive`."""
    valid_df = scored.where(
        is_valid_class("label", n_classes) & is_valid_probability_array(n_classes)
    )
    exploded = valid_df.select(
        "*", F.posexplode("probability").alias("class_id", "score")
    )
    return exploded.drop("probability").withColumn(
        "is_positive", F.expr("int(label = class_id)")
    )


def stack_by_true_class(scored: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Explode `probability` into one row per `class_id` and add the `true_class` name."""
    exploded = class_scores(scored, len(class_names)).drop("is_positive")
    named = exploded.withColumn("true_class", name_at(class_names, "label"))
    return named.withColumnRenamed("score", "probability")
