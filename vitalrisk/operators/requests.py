"""Transformations for unlabelled scoring requests. All support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrisk.functions.probabilities import class_probability_columns
from vitalrisk.functions.values import is_finite_list, to_utc_date
from vitalrisk.operators.groups import deduplicate_within_batches
from vitalrisk.operators.records import (
    unpack_features,
    with_feature_names,
    unpivot_readings,
)
from vitalrisk.operators.scaling import Scaler
from vitalrisk.operators.scoring import Scorer, score, with_display_columns
from vitalrisk.spec import RISK_NAMES, RISK_PROBABILITIES, VITALS

RESULT_COLUMNS = (
    "scorable",
    *RISK_PROBABILITIES,
    "prediction",
    "class_name",
    "confidence_pct",
)
EXTREME_Z_THRESHOLD = 3


def _is_scorable() -> Column:
    return is_finite_list("vitals", len(VITALS))


def deduplicate_requests(requests: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Deduplicate retried requests, returning `request_id`, `keep_cols` and a column per vital."""
    unpacked = unpack_features(requests, "vitals", VITALS).select(
        "request_id", *keep_cols, *VITALS
    )
    if unpacked.isStreaming:
        return deduplicate_within_batches(unpacked, ["request_id"]).dropDuplicates(
            ["request_id"]
        )
    # Retries are exact duplicates. Grouping by ID alone would sort rows that include long notes.
    return unpacked.distinct()


def scorable_requests(requests: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Apply `deduplicate_requests` to requests whose `vitals` is exactly six finite numbers."""
    return deduplicate_requests(requests.where(_is_scorable()), *keep_cols)


def unscorable_requests(requests: DataFrame) -> DataFrame:
    """Return distinct unscorable requests with their original columns and a rejection `reason`."""
    reason = F.when(F.isnull("vitals"), "missing_vitals")
    reason = reason.when(F.size("vitals") != len(VITALS), "wrong_length")
    unscorable = requests.where(~_is_scorable().eqNullSafe(True)).distinct()
    return unscorable.withColumn("reason", reason.otherwise("unusable_vital"))


def predict_requests(unpacked: DataFrame, model: Scorer, *keep_cols: str) -> DataFrame:
    """Score requests, returning `request_id`, `keep_cols` and `RESULT_COLUMNS`.

    The prediction columns are null unless `scorable` is true.
    """
    scored = with_display_columns(score(unpacked, model, VITALS), RISK_NAMES).select(
        "*",
        F.isnotnull("probability").alias("scorable"),
        *class_probability_columns(RISK_PROBABILITIES),
    )
    return scored.select("request_id", *keep_cols, *RESULT_COLUMNS)


def monthly_drift(requests: DataFrame, scaler: Scaler) -> DataFrame:
    """Summarise z-scores per UTC month and vital to show drift from zero mean and unit variance."""
    month = F.trunc(to_utc_date("requested_at"), "month").alias("month")
    monthly_requests = scorable_requests(
        requests.where("requested_at IS NOT NULL"), month
    )
    drift = (
        unpivot_readings(scaler.transform(monthly_requests, VITALS), VITALS, "month")
        .groupBy("month", "position")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean_z"),
            F.stddev_pop("value").alias("std_z"),
            F.expr(f"count_if(abs(value) > {EXTREME_Z_THRESHOLD}) AS n_extreme"),
        )
    )
    return with_feature_names(drift, VITALS)
