"""Load and save models as rows of the `risk_models` table or as exported folders of plain JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalrisk.learning.model import RiskModel
from vitalrisk.learning.settings import TrainingSettings
from vitalrisk.operators.scaling import DOCUMENT_SCHEMA, Scaler
from vitalrisk.runtime import create_local_df
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import current_version
from vitalrisk.sources.tables import SCHEMAS, table_path
from vitalrisk.spec import CHECKUPS, N_RISK_CLASSES, VITALS, TableSpec

CURRENT = "current"
PREVIOUS = "previous"
COMPACT = "compact"
# Name that distinguishes a newly trained model from the stored models.
CANDIDATE_MODEL_NAME = "candidate"
QUANTIZATION_BITS = 8
SCALER_FILE = "scaler.json"
NETWORK_FILE = "network.json"
SETTINGS_FILE = "settings.json"
# Loaded models are sent to every task, so limit how many can be loaded at once.
MAX_MODELS = 256


def load_stored_models(
    spark: SparkSession, input_dir: str, *names: str
) -> dict[str, RiskModel]:
    """Load the named models (default: all) from `risk_models`, a small, fixed table of releases."""
    table = spark.read.schema(SCHEMAS["risk_models"]).parquet(
        table_path(input_dir, "risk_models")
    )
    if names:
        table = table.where(F.col("model_name").isin(*names))
    rows_by_name = {row.model_name: row for row in table.take(MAX_MODELS + 1)}
    if len(rows_by_name) > MAX_MODELS:
        raise ValueError(
            f"more than {MAX_MODELS} models cannot be loaded at once; name fewer"
        )
    missing = [name for name in names if name not in rows_by_name]
    if missing or not rows_by_name:
        raise LookupError(f"risk_models has no model {', '.join(missing) or 'at all'}")
    return {
        name: _model_from_row(rows_by_name[name])
        for name in names or sorted(rows_by_name)
    }


def load_stored_model(
    spark: SparkSession, input_dir: str, name: str = CURRENT
) -> RiskModel:
    return load_stored_models(spark, input_dir, name)[name]


def resolve_model(
    spark: SparkSession, input_dir: str, name: str, model_dir: str | None = None
) -> RiskModel:
    """Load the latest export in output folder `model_dir` if given, else the stored model `name`."""
    if model_dir:
        return load_model(current_version(spark, model_dir) / "model")
    return load_stored_model(spark, input_dir, name)


def load_models_to_compare(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> dict[str, RiskModel]:
    """Load all stored models, plus the export in `model_dir` (if given) as `CANDIDATE_MODEL_NAME`."""
    candidate = (
        {
            CANDIDATE_MODEL_NAME: resolve_model(
                spark, input_dir, CANDIDATE_MODEL_NAME, model_dir
            )
        }
        if model_dir
        else {}
    )
    return load_stored_models(spark, input_dir) | candidate


def write_models(models_by_name: Mapping[str, RiskModel], folder: Folder) -> None:
    """Write a new `risk_models` table into `folder`."""
    columns = StructType.fromDDL(SCHEMAS["risk_models"]).names
    rows = []
    for name, model in models_by_name.items():
        scaler_json = json.dumps(model.scaler.document(), indent=2)
        row = {
            "model_name": name,
            "scaler_json": scaler_json,
        } | model.network.document()
        rows.append([row[column] for column in columns])
    table = create_local_df(folder.spark, rows, SCHEMAS["risk_models"])
    table.write.parquet(table_path(folder.path, "risk_models"))


def _model_from_row(row: Row) -> RiskModel:
    try:
        scaler = json.loads(row.scaler_json or "{}")
        return RiskModel.from_documents(
            scaler, row.asDict(), len(VITALS), N_RISK_CLASSES
        )
    except ValueError as error:
        raise ValueError(f"model {row.model_name} is unusable: {error}") from error


def save_scaler(scaler: Scaler, folder: Folder) -> None:
    folder.write_json(SCALER_FILE, scaler.document(), indent=2)


def read_scaler(folder: Folder) -> DataFrame:
    """Read a single-line or multiline scaler JSON file as one row per feature `position`."""
    reader = folder.spark.read.schema(DOCUMENT_SCHEMA).options(
        multiLine=True, mode="FAILFAST"
    )
    scaler_df = reader.json((folder / SCALER_FILE).path)
    exploded_df = scaler_df.select(
        "*", F.posexplode("feature_names").alias("position", "feature_name")
    )
    return exploded_df.selectExpr(
        "position",
        "feature_name",
        "mean[position] AS mean",
        "scale[position] AS scale",
        "note",
    )


def save_model(
    model: RiskModel, folder: Folder, settings: TrainingSettings | None = None
) -> None:
    """Export the scaler, weights and optional training settings at full precision."""
    save_scaler(model.scaler, folder)
    folder.write_json(NETWORK_FILE, model.network.document())
    if settings:
        folder.write_json(SETTINGS_FILE, asdict(settings), indent=2)


def save_quantized_model(
    model: RiskModel, folder: Folder, bits: int = QUANTIZATION_BITS
) -> None:
    """Export the model with its kernels quantized to integers, in a format `load_model` can read."""
    save_scaler(model.scaler, folder)
    folder.write_json(NETWORK_FILE, model.network.quantized_document(bits))


def load_model(folder: Folder, spec: TableSpec = CHECKUPS) -> RiskModel:
    """Load an exported model, raising if a file is missing or a shape does not match `spec`."""
    scaler = folder.read_json(SCALER_FILE)
    tensors = folder.read_json(NETWORK_FILE)
    try:
        return RiskModel.from_documents(
            scaler, tensors, len(spec.features), spec.n_classes
        )
    except ValueError as error:
        raise ValueError(f"the model in {folder.path} is unusable: {error}") from error
