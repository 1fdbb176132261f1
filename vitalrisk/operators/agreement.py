"""Prediction agreement checks between two copies of a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrisk.operators.predictions import with_prediction


def compute_agreement(
    first: DataFrame, second: DataFrame, key: str, timestamp_col: str, n_classes: int
) -> DataFrame:
    """Compare the latest prediction per key in two scored tables and return one summary row.

    `n` counts the distinct keys across both tables. `mismatches` counts the keys whose predictions
    differ or are valid on only one side. A union and aggregation is used instead of a join, so one
    shuffle is enough and frequently scored keys are partially aggregated before it.
    """
    predictions = [
        with_prediction(df, n_classes).select(
            key, "prediction", F.col(timestamp_col).alias(name)
        )
        for name, df in (("first_at", first), ("second_at", second))
    ]
    latest_predictions = (
        predictions[0]
        .unionByName(predictions[1], allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.max_by("prediction", "first_at").alias("a"),
            F.max_by("prediction", "second_at").alias("b"),
        )
    )
    return latest_predictions.selectExpr(
        "count(*) AS n",
        "count_if(a != b) AS n_different",
        "count_if(a IS NOT NULL AND b IS NULL) AS n_only_first",
        "count_if(a IS NULL AND b IS NOT NULL) AS n_only_second",
        "count_if(a IS DISTINCT FROM b) AS mismatches",
        "count_if(a IS DISTINCT FROM b) = 0 AS verified",
    )
