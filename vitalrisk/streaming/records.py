"""Streaming jobs that incrementally update labelled records and their scaler statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalrisk.operators import uploads
from vitalrisk.operators.records import usable_rows
from vitalrisk.operators.scaling import Scaler, scaler_stats
from vitalrisk.runtime import run_concurrently
from vitalrisk.sources.files import Folder
from vitalrisk.sources.keyed_table import KeyedTable
from vitalrisk.sources.models import save_scaler
from vitalrisk.sources.outputs import (
    new_version,
    output_folder,
    read_output,
    write_table,
)
from vitalrisk.sources.tables import SCHEMAS
from vitalrisk.spec import CHECKUPS
from vitalrisk.streaming.job import StreamJob


def latest_records(root: Folder) -> KeyedTable:
    """Return the output table of `stream_upload_upsert`: each record's latest valid version."""
    schema = StructType.fromDDL(uploads.VERSION_SCHEMA)
    return KeyedTable(
        root / "records", schema, ["record_id"], precedence=uploads.VERSION_COLUMNS
    )


def quarantined_uploads(root: Folder) -> KeyedTable:
    """Return the uploads rejected by `stream_upload_upsert`, with the reason in `status`."""
    schema = StructType.fromDDL(f"{SCHEMAS['checkup_uploads']}, status string")
    return KeyedTable(root / "quarantine", schema, ["upload_id"])


def stream_upload_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll_seconds: int = 0,
) -> DataFrame:
    """Validate incoming uploads and upsert them into `latest_records` or `quarantined_uploads`.

    The table resolves each key to its latest version, so batches are stateless and do not read
    existing rows.
    """
    root = output_folder(spark, output_dir, "stream_upload_upsert")
    job = StreamJob(input_dir, root, poll_seconds)
    records = latest_records(root)
    quarantine = quarantined_uploads(root)

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert_valid = partial(records.upsert, uploads.get_latest_versions(batch_df))
        run_concurrently(
            spark,
            [
                upsert_valid,
                partial(quarantine.upsert, uploads.rejected_uploads(batch_df)),
            ],
        )

    job.for_each_batch(job.arrivals("checkup_uploads"), upsert_batch)
    return records.read().drop("sent_at")


def stream_scaler_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll_seconds: int = 0,
) -> DataFrame:
    """Incrementally update the scaler to match a fit on all checkups, without rereading old rows.

    After each batch, `stats` and `scaler.json` are published as a new output version.
    """
    root = output_folder(spark, output_dir, "stream_scaler_stats")
    job = StreamJob(input_dir, root, poll_seconds)

    def publish_scaler(stats_df: DataFrame) -> None:
        with new_version(root) as folder:
            save_scaler(
                Scaler.from_stats(write_table(stats_df, folder / "stats"), CHECKUPS),
                folder,
            )

    valid_df = usable_rows(job.arrivals("checkups"), CHECKUPS)
    job.for_each_batch(scaler_stats(valid_df, CHECKUPS), publish_scaler, "complete")
    return read_output(spark, root.path, "stats")
