"""Jobs that score requests from clinics and monitor them for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalrisk.functions.probabilities import argmax_class
from vitalrisk.operators import requests
from vitalrisk.operators.scoring import Scorer, probability
from vitalrisk.sources import models
from vitalrisk.sources.files import Folder
from vitalrisk.sources.keyed_table import KeyedTable
from vitalrisk.sources.outputs import (
    new_version,
    output_folder,
    write_table,
    write_tables,
)
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import VITALS

RESULTS_SCHEMA = "request_id bigint, clinic_id bigint, model_name string, prediction int, confidence double"


def write_answers(incoming: DataFrame, model: Scorer, folder: Folder) -> DataFrame:
    """Write `scored_requests` and `unscorable_requests`, and return one row per request."""
    passthrough_cols = ("clinic_id", "name", "note")
    scored = requests.predict_requests(
        requests.scorable_requests(incoming, *passthrough_cols),
        model,
        *passthrough_cols,
    )
    unscorable = requests.unscorable_requests(incoming)
    tables = write_tables(
        folder, {"scored_requests": scored, "unscorable_requests": unscorable}
    )
    unscored = tables["unscorable_requests"].selectExpr(
        "request_id", *passthrough_cols, "false AS scorable"
    )
    return tables["scored_requests"].unionByName(unscored, allowMissingColumns=True)


def score_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = models.CURRENT,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each request, returning its class probabilities, risk class name and confidence.

    Uses a stored model, or the one exported to the training output folder `model_dir`. Writes
    `scored_requests`, and `unscorable_requests` with the rejection reason.
    """
    model = models.resolve_model(spark, input_dir, model_name, model_dir)
    incoming = read_table(spark, input_dir, "scoring_requests")
    with new_version(output_folder(spark, output_dir, "score_records")) as folder:
        return write_answers(incoming, model, folder).select(
            "request_id", "name", *requests.RESULT_COLUMNS
        )


def request_results(root: Folder) -> KeyedTable:
    """Return the results table that `rescore_requests` maintains under `root`, keyed by request."""
    return KeyedTable(
        root / "results", StructType.fromDDL(RESULTS_SCHEMA), ["request_id"]
    )


def rescore_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    old_model: str = models.PREVIOUS,
    new_model: str = models.CURRENT,
    model_dir: str | None = None,
) -> DataFrame:
    """Roll out a new model, and return the requests whose risk class it changes.

    If the `request_results` table does not exist, it is initialized from the old model. The new
    model's results are then upserted into it. Both models score in a single pass, written to
    `comparison`. If the training output folder `model_dir` is given, its exported model is rolled
    out as `candidate`, and `new_model` is treated as the old model.
    """
    if model_dir:
        old_model = new_model
        new_model = models.CANDIDATE_MODEL_NAME
    model_names = {"old": old_model, "new": new_model}
    models_by_role = {
        "old": models.load_stored_model(spark, input_dir, old_model),
        "new": models.resolve_model(spark, input_dir, new_model, model_dir),
    }
    incoming = read_table(spark, input_dir, "scoring_requests")
    scored = requests.scorable_requests(incoming, "clinic_id").withColumns(
        {role: probability(model, VITALS) for role, model in models_by_role.items()}
    )
    comparison = scored.select(
        "request_id",
        "clinic_id",
        *[argmax_class(role).alias(f"{role}_prediction") for role in model_names],
        *[F.array_max(role).alias(f"{role}_confidence") for role in model_names],
    )

    def get_model_results(role: str) -> DataFrame:
        renames = {
            f"{role}_prediction": "prediction",
            f"{role}_confidence": "confidence",
        }
        return comparison.withColumnsRenamed(renames).withColumn(
            "model_name", F.lit(model_names[role])
        )

    root = output_folder(spark, output_dir, "rescore_requests")
    with new_version(root) as folder:
        comparison = write_table(comparison, folder / "comparison")
        results = request_results(root)
        if not results.exists():
            results.replace(get_model_results("old"))
        results.upsert(get_model_results("new"))
    changed = comparison.where("old_prediction != new_prediction").drop(
        "old_confidence"
    )
    return changed.withColumn("escalated", F.expr("new_prediction > old_prediction"))


def request_drift(
    spark: SparkSession,
    input_dir: str,
    model_name: str = models.CURRENT,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure monthly drift in incoming vitals against a stored or exported model's scaler."""
    scaler = models.resolve_model(spark, input_dir, model_name, model_dir).scaler
    return requests.monthly_drift(
        read_table(spark, input_dir, "scoring_requests"), scaler
    )
