"""Model inference on batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrisk.functions.batches import matrix_to_list_array, stack_columns
from vitalrisk.functions.probabilities import confidence, argmax_class
from vitalrisk.functions.values import name_at
from vitalrisk.spec import TableSpec


class Scorer(Protocol):
    """Any model that can be pickled and applied to a batch of records."""

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict class probabilities from finite raw features. Both have one column per record."""


def probability(model: Scorer, features: Sequence[str]) -> Column:
    """Return an array column of class probabilities, null unless all features are finite.

    The model runs as matrix products over Arrow batches. Written as column expressions, even a
    small network would exceed the JVM's method size limit for compilation.
    """

    def predict(*columns: pa.Array) -> pa.Array:
        x = stack_columns(columns)
        invalid_mask = ~np.isfinite(x).all(axis=0)
        x[:, invalid_mask] = 0.0
        return matrix_to_list_array(model.probabilities(x).T, invalid_mask)

    return F.arrow_udf(predict, "array<double>")(*features)


def score(df: DataFrame, model: Scorer, features: Sequence[str]) -> DataFrame:
    """Add a `probability` array column with the model's class probabilities."""
    return df.withColumn("probability", probability(model, features))


def score_labelled(df: DataFrame, model: Scorer, spec: TableSpec) -> DataFrame:
    """Score valid rows, replacing features with `probability` and renaming the label to `label`."""
    scored = score(df, model, spec.features).drop(*spec.features, *spec.stored_columns)
    return scored.withColumnRenamed(spec.label, "label")


def score_with_models(
    df: DataFrame, models: Mapping[str, Scorer], features: Sequence[str]
) -> DataFrame:
    """Return one row per record and model, with `model_name` and `probability`, in one scan."""
    results = [
        F.struct(
            F.lit(name).alias("model_name"),
            probability(model, features).alias("probability"),
        )
        for name, model in models.items()
    ]
    return df.select("*", F.inline(F.array(*results)))


def with_display_columns(scored: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Add the columns shown to health workers: `prediction`, `class_name` and `confidence_pct`."""
    return scored.withColumn("prediction", argmax_class()).withColumns(
        {
            "class_name": name_at([name.upper() for name in class_names], "prediction"),
            "confidence_pct": 100 * confidence(),
        }
    )


def compare_predictions(
    df: DataFrame, original: Scorer, candidates: Mapping[str, Scorer], spec: TableSpec
) -> DataFrame:
    """Compare each candidate model's predictions with the original model's.

    Returns one row per record and `candidate`, with both predicted classes and `shift`, the
    maximum absolute difference in class probability.
    """
    probability_cols = [
        probability(model, spec.features) for model in (original, *candidates.values())
    ]
    scored = df.select(
        spec.key, *[column.alias(f"_{i}") for i, column in enumerate(probability_cols)]
    )

    def compare_to_original(name: str, candidate_col: str) -> Column:
        abs_diffs = ", ".join(
            f"abs({candidate_col}[{c}] - _0[{c}])" for c in range(spec.n_classes)
        )
        return F.struct(
            F.lit(name).alias("candidate"),
            argmax_class("_0").alias("original_prediction"),
            argmax_class(candidate_col).alias("candidate_prediction"),
            F.expr(f"greatest({abs_diffs}) AS shift"),
        )

    comparisons = [
        compare_to_original(name, f"_{i}") for i, name in enumerate(candidates, 1)
    ]
    return scored.select(spec.key, F.inline(F.array(*comparisons)))


def find_disagreements(
    df: DataFrame, original: Scorer, candidates: Mapping[str, Scorer], spec: TableSpec
) -> DataFrame:
    """Return the rows of `compare_predictions` where the predicted classes differ."""
    comparisons = compare_predictions(df, original, candidates, spec)
    return comparisons.where("original_prediction != candidate_prediction")
