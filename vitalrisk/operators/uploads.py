"""Validation of raw uploads and preparation of upserts into the labelled records table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrisk.operators.groups import latest
from vitalrisk.operators.records import nullify_non_finite
from vitalrisk.spec import VITALS

# The comma-separated payload fields in order, each with its data type and validation regex.
WHOLE = r"[0-9]{1,3}"
DECIMAL = r"[0-9]{1,3}(?:\.[0-9]++)?"
CLASS = r"[012]"
PAYLOAD_FIELDS = {
    "age": ("int", WHOLE),
    "systolic_bp": ("int", WHOLE),
    "diastolic_bp": ("int", WHOLE),
    "blood_glucose": ("double", DECIMAL),
    "body_temp": ("double", DECIMAL),
    "heart_rate": ("int", WHOLE),
    "risk_level": ("int", CLASS),
}
# Ordering columns for deduplication: the version that sorts highest is a record's latest.
VERSION_COLUMNS = ("sent_at", "upload_id")
VERSION_SCHEMA = "record_id bigint, sent_at timestamp, upload_id bigint, " + ", ".join(
    f"{name} {data_type}" for name, (data_type, _) in PAYLOAD_FIELDS.items()
)

# Fields may be empty or space-padded. Possessive quantifiers keep matching linear on long payloads.
_PADDED_FIELD_PATTERNS = [
    f" *+(?:{pattern})? *+" for _, pattern in PAYLOAD_FIELDS.values()
]
_VALID_PAYLOAD_PATTERN = rf"\A{','.join(_PADDED_FIELD_PATTERNS)}\z"
_VALID_VITALS_PATTERN = rf"\A{','.join(_PADDED_FIELD_PATTERNS[:-1])},"


def accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Keep uploads with a record id and a valid payload, parsing the payload into typed columns."""
    valid_uploads = uploads.where(
        F.isnotnull("record_id") & F.col("payload").rlike(_VALID_PAYLOAD_PATTERN)
    )
    tokenized = valid_uploads.withColumn(
        "payload", F.expr("split(replace(payload, ' ', ''), ',')")
    )
    typed_cols = {
        name: F.expr(f"cast(nullif(payload[{i}], '') AS {data_type})")
        for i, (name, (data_type, _)) in enumerate(PAYLOAD_FIELDS.items())
    }
    return tokenized.withColumns(typed_cols).drop("payload")


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return invalid uploads, unparsed and deduplicated by `upload_id`.

    `status` holds the first validation check that failed.
    """
    status = (
        F.when(F.isnull("record_id"), "no_record_id")
        .when(F.col("payload").rlike(_VALID_PAYLOAD_PATTERN), None)
        .when(
            F.expr(f"NOT size(split(payload, ',')) <=> {len(PAYLOAD_FIELDS)}"),
            "bad_field_count",
        )
        .when(F.col("payload").rlike(_VALID_VITALS_PATTERN), "bad_label")
        .otherwise("bad_number")
    )
    rejected = uploads.withColumn("status", status).where("status IS NOT NULL")
    return rejected.dropDuplicates(["upload_id"])


def get_latest_versions(uploads: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest accepted upload for each record.

    The result has `record_id`, `VERSION_COLUMNS`, `PAYLOAD_FIELDS` and `extra_cols`.
    """
    versions = accepted_uploads(uploads).select(
        "record_id", *VERSION_COLUMNS, *PAYLOAD_FIELDS, *extra_cols
    )
    return latest(versions, ["record_id"], VERSION_COLUMNS)


def to_merged_schema(checkups: DataFrame) -> DataFrame:
    """Convert checkups to the merged table's schema, as records with no upload applied."""
    lineage_cols = {"action": F.lit("kept"), "checkup_clinic_id": F.col("clinic_id")}
    null_version_cols = dict.fromkeys(VERSION_COLUMNS, F.lit(None))
    return nullify_non_finite(checkups, VITALS).withColumns(
        lineage_cols | null_version_cols
    )


def checkup_changes(checkups: DataFrame, target: DataFrame) -> DataFrame:
    """Build the upsert rows for checkups not yet merged into `target`.

    If an upload already inserted the record, its values are kept and the record becomes `updated`.
    """
    new_checkups = to_merged_schema(
        checkups.join(target.where("action != 'inserted'"), "record_id", "left_anti")
    )
    inserted = target.where("action = 'inserted'").selectExpr(
        "record_id", "struct(*) AS upload"
    )
    has_upload = F.isnotnull("upload")
    upload_overrides = {
        name: F.when(has_upload, F.col(f"upload.{name}")).otherwise(F.col(name))
        for name in (*VERSION_COLUMNS, *PAYLOAD_FIELDS, "received_at")
    }
    lineage_cols = {
        "clinic_id": F.coalesce("upload.clinic_id", "clinic_id"),
        "action": F.when(has_upload, "updated").otherwise("kept"),
    }
    return (
        new_checkups.join(inserted, "record_id", "left")
        .withColumns(upload_overrides | lineage_cols)
        .drop("upload")
    )


def upload_changes(latest_uploads: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Build the upsert rows for uploads that are missing from or newer than `target_rows`.

    `target_rows` are the matching rows of the merged table. A record that originated as a checkup
    is marked `updated`. It keeps its `measured_at`, and falls back to the checkup's clinic if the
    upload has none. A record that originated as an upload is marked `inserted`, even after later
    corrections.
    """
    version = F.struct(*VERSION_COLUMNS)
    existing = target_rows.select(
        "record_id",
        version.alias("stored"),
        "action",
        "measured_at",
        "checkup_clinic_id",
    )
    joined = latest_uploads.join(existing, "record_id", "left")
    return joined.where(F.isnull("stored") | (version > F.col("stored"))).withColumns(
        {
            "action": F.expr("if(action != 'inserted', 'updated', 'inserted')"),
            "clinic_id": F.coalesce("clinic_id", "checkup_clinic_id"),
        }
    )
