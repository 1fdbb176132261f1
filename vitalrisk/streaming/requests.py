"""Streaming jobs that score incoming requests.

Jobs use either a stored model or the one exported to a training job's output directory `model_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalrisk.functions.values import to_utc_date
from vitalrisk.operators import requests
from vitalrisk.sources import models
from vitalrisk.sources.files import Folder
from vitalrisk.sources.keyed_table import KeyedTable
from vitalrisk.sources.outputs import output_folder
from vitalrisk.streaming.job import StreamJob

RISK_COUNTS = ("n_low", "n_moderate", "n_high")


def daily_counts(root: Folder) -> KeyedTable:
    """Return the output table of `stream_daily_risk_counts`, with one row per clinic and day."""
    counts_ddl = ", ".join(f"{name} bigint" for name in (*RISK_COUNTS, "n_unscorable"))
    schema = StructType.fromDDL(f"clinic_id bigint, day date, {counts_ddl}")
    return KeyedTable(root / "daily_counts", schema, ["clinic_id", "day"])


def score_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = models.CURRENT,
    model_dir: str | None = None,
    poll_seconds: int = 0,
) -> DataFrame:
    """Score requests as `score_records` does, appending each to `results` exactly once."""
    root = output_folder(spark, output_dir, "score_stream")
    job = StreamJob(input_dir, root, poll_seconds)
    model = models.resolve_model(spark, input_dir, model_name, model_dir)
    requests_df = job.arrivals("scoring_requests")
    scored_df = requests.predict_requests(
        requests.deduplicate_requests(requests_df), model
    )
    return job.append_rows(scored_df, "results")


def stream_daily_risk_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = models.CURRENT,
    model_dir: str | None = None,
    poll_seconds: int = 0,
) -> DataFrame:
    """Incrementally update `daily_counts` of predicted risk levels per clinic.

    A late-arriving request updates the counts for its event date.
    """
    root = output_folder(spark, output_dir, "stream_daily_risk_counts")
    job = StreamJob(input_dir, root, poll_seconds)
    model = models.resolve_model(spark, input_dir, model_name, model_dir)
    requests_df = job.arrivals("scoring_requests", "clinic_id", "received_at")
    day = to_utc_date(F.coalesce("requested_at", "received_at")).alias("day")
    group_cols = ["clinic_id", "day"]
    scored_df = requests.predict_requests(
        requests.deduplicate_requests(requests_df, "clinic_id", day), model, *group_cols
    )
    counts_df = scored_df.groupBy(*group_cols).agg(
        *[
            F.count_if(F.col("prediction") == c).alias(name)
            for c, name in enumerate(RISK_COUNTS)
        ],
        F.count_if(F.isnull("prediction")).alias("n_unscorable"),
    )
    return job.keep_current(counts_df, daily_counts(root))
