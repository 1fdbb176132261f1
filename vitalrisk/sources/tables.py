"""Schemas and readers for the input tables, stored as `NAME.parquet` in an input folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from vitalrisk.sources.files import Folder
from vitalrisk.sources.keyed_table import KeyedTable

SCHEMAS = {
    "checkups": (
        "record_id bigint, clinic_id bigint, measured_at timestamp, received_at timestamp, "
        "age int, systolic_bp int, diastolic_bp int, blood_glucose double, body_temp double, "
        "heart_rate int, risk_level int"
    ),
    "checkup_uploads": (
        "upload_id bigint, record_id bigint, clinic_id bigint, sent_at timestamp, "
        "received_at timestamp, payload string"
    ),
    "scoring_requests": (
        "request_id bigint, clinic_id bigint, requested_at timestamp, received_at timestamp, "
        "name string, vitals array<double>, note string"
    ),
    "holdout_scores": "record_id bigint, scored_at timestamp, label int, probability array<double>",
    "device_scores": "record_id bigint, scored_at timestamp, probability array<double>",
    "training_runs": "run_id string, started_at timestamp, learning_rate double, l2_penalty double",
    "epoch_logs": (
        "run_id string, epoch int, logged_at timestamp, loss double, accuracy double, "
        "val_loss double, val_accuracy double, lr double"
    ),
    "run_scores": (
        "run_id string, record_id bigint, split string, label int, probability array<double>"
    ),
    "risk_models": (
        "model_name string, scaler_json string, w1 array<array<double>>, b1 array<double>, "
        "bn_gamma array<double>, bn_beta array<double>, bn_mean array<double>, "
        "bn_var array<double>, w2 array<array<double>>, b2 array<double>, "
        "w3 array<array<double>>, b3 array<double>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": "event_type string, value double",
    "lineitem": "l_quantity double, l_extendedprice double, l_discount double, l_tax double",
}

# Metadata columns. Missing ones are read as null unless a job requires them.
OPTIONAL_COLUMNS = frozenset(
    {"clinic_id", "measured_at", "received_at", "name", "note"}
)


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def merged_checkups(root: Folder) -> KeyedTable:
    """Return the table that `merge_uploads` maintains: all checkup columns plus lineage columns."""
    lineage_ddl = (
        "action string, upload_id bigint, sent_at timestamp, checkup_clinic_id bigint"
    )
    schema = StructType.fromDDL(f"{SCHEMAS['checkups']}, {lineage_ddl}")
    return KeyedTable(root / "checkups", schema, ["record_id"])


def read_table(
    spark: SparkSession, input_dir: str, name: str, *required_cols: str
) -> DataFrame:
    """Read a table from a Parquet file or folder, using the schema from `get_validated_schema`.

    `input_dir` may also be the output folder of `merge_uploads`, to read the merged checkups.
    """
    folder = Folder(spark, input_dir)
    if name == "checkups" and not folder.has(f"{name}.parquet") and folder.has(name):
        return (
            merged_checkups(folder)
            .read()
            .select(StructType.fromDDL(SCHEMAS[name]).names)
        )
    schema = get_validated_schema(spark, input_dir, name, *required_cols)
    return spark.read.schema(schema).parquet(table_path(input_dir, name))


def get_validated_schema(
    spark: SparkSession, input_dir: str, name: str, *required_cols: str
) -> StructType:
    """Validate the stored columns against the declared schema and return the schema to read with.

    Fails fast, because Parquet would read a missing column as nulls and only fail on a type
    mismatch mid-job. A numeric column may be stored as any numeric type, and an optional column
    may be missing unless it is in `required_cols`.
    """
    path = table_path(input_dir, name)
    try:
        stored_types = {
            field.name: field.dataType for field in spark.read.parquet(path).schema
        }
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # The folder has no files yet.
        return StructType.fromDDL(SCHEMAS[name])
    schema, mismatches = StructType(), []
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected = field.dataType
        actual = stored_types.get(field.name)
        if actual is None:
            if field.name in required_cols or field.name not in OPTIONAL_COLUMNS:
                mismatches.append(f"{field.name} is missing")
        elif isinstance(expected, NumericType):
            if not isinstance(actual, NumericType):
                mismatches.append(
                    f"{field.name} is {actual.simpleString()}, not numeric"
                )
        elif actual.simpleString() != expected.simpleString():
            mismatches.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
        schema.add(field.name, actual or expected)
    if mismatches:
        raise ValueError(f"{path} is not a {name} table: {'; '.join(mismatches)}")
    return schema
