"""Streaming accuracy and device parity monitors for a deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalrisk.functions.probabilities import is_valid_probability_array, argmax_class
from vitalrisk.functions.values import to_utc_date
from vitalrisk.operators import metrics
from vitalrisk.operators.groups import deduplicate_within_batches
from vitalrisk.operators.predictions import get_valid_outcomes
from vitalrisk.sources.files import Folder
from vitalrisk.sources.keyed_table import KeyedTable
from vitalrisk.sources.outputs import output_folder
from vitalrisk.sources.tables import get_validated_schema
from vitalrisk.spec import N_RISK_CLASSES
from vitalrisk.streaming.job import StreamJob

# Maximum number of salt buckets for a hot key's device results. Checkpointed state depends on it.
SALTS = 1024
# A record is a hot key in any Arrow batch (10,000 rows) where it has more results than this.
BUSY_RESULTS = 8


def daily_quality(root: Folder) -> KeyedTable:
    """Return the output table of `stream_accuracy_monitor`, with one row per day."""
    schema = StructType.fromDDL(
        "day date, n bigint, accuracy double, grade string, n_high bigint, high_risk_recall double"
    )
    return KeyedTable(root / "daily_quality", schema, ["day"])


def stream_accuracy_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll_seconds: int = 0,
) -> DataFrame:
    """Incrementally update `daily_quality` from labelled scores, including all late data."""
    root = output_folder(spark, output_dir, "stream_accuracy_monitor")
    job = StreamJob(input_dir, root, poll_seconds)
    outcomes_df = get_valid_outcomes(job.arrivals("holdout_scores"), N_RISK_CLASSES)
    daily_df = metrics.quality(
        outcomes_df.withColumn("day", to_utc_date("scored_at")), ["day"]
    )
    return job.keep_current(
        daily_df.select("day", *metrics.SCREENING_COLUMNS), daily_quality(root)
    )


def parity_alerts(device_scores: DataFrame, server_scores: DataFrame) -> DataFrame:
    """Return device results whose predicted class differs from the server's for the same record.

    Non-skewed results are stored in state once, by an unsalted join; only alerts reach a second
    stateful operator. A device can score the same record any number of times, so results for hot
    keys are salted by timestamp, and the server result is replicated to each salt in use.
    """
    result_key = ["record_id", "device_scored_at"]
    device_df = device_scores.where(is_valid_probability_array(N_RISK_CLASSES)).select(
        "record_id",
        F.col("scored_at").alias("device_scored_at"),
        argmax_class().alias("device_prediction"),
    )
    server_df = server_scores.where(is_valid_probability_array(N_RISK_CLASSES)).select(
        "record_id", argmax_class().alias("holdout_prediction")
    )
    deduped_df = deduplicate_within_batches(device_df, result_key, count_by="record_id")
    unsalted_df = deduped_df.where(F.col("nearby") <= BUSY_RESULTS).join(
        server_df, "record_id"
    )
    salt = F.pmod(F.xxhash64("device_scored_at"), F.lit(SALTS))
    salted_df = deduped_df.where(F.col("nearby") > BUSY_RESULTS).withColumn(
        "salt", salt
    )
    replicated_df = (
        salted_df.select("record_id", "salt")
        .dropDuplicates()
        .join(server_df, "record_id")
    )
    return (
        unsalted_df.unionByName(
            salted_df.join(replicated_df, ["record_id", "salt"]).drop("salt")
        )
        .where("holdout_prediction != device_prediction")
        .select(*result_key, "holdout_prediction", "device_prediction")
        .dropDuplicates(result_key)
    )


def stream_device_parity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll_seconds: int = 0,
) -> DataFrame:
    """Append each device/server mismatch to `alerts` exactly once, regardless of arrival order."""
    root = output_folder(spark, output_dir, "stream_device_parity")
    job = StreamJob(input_dir, root, poll_seconds)
    # Validate both schemas before processing either table.
    get_validated_schema(spark, input_dir, "holdout_scores")
    alerts_df = parity_alerts(
        job.arrivals("device_scores"), job.arrivals("holdout_scores")
    )
    return job.append_rows(alerts_df, "alerts")
