"""Jobs that roll out a newly trained model to the server and, in quantized form, to mobile."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.functions.probabilities import argmax_class
from vitalrisk.learning.settings import TrainingSettings
from vitalrisk.learning.training import train
from vitalrisk.operators import metrics, requests, scoring
from vitalrisk.operators.predictions import with_outcome
from vitalrisk.operators.splitting import TEST
from vitalrisk.plans.inputs import split_checkups
from vitalrisk.plans.reports import write_importance
from vitalrisk.runtime import run_concurrently, materialize
from vitalrisk.sources import models
from vitalrisk.sources.outputs import (
    new_version,
    output_folder,
    write_table,
    write_tables,
)
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import CHECKUPS, HIGH_RISK, N_RISK_CLASSES, VITALS


def _request_impact(
    requests_df: DataFrame, registered_models: Mapping[str, scoring.Scorer]
) -> DataFrame:
    """Summarize each model's request predictions and how they differ from the current model's."""
    current_prediction = argmax_class(
        scoring.probability(registered_models[models.CURRENT], VITALS)
    )
    scored = scoring.score_with_models(
        requests_df.withColumn("in_use", current_prediction), registered_models, VITALS
    )
    return scored.groupBy("model_name").agg(
        F.count("*").alias("n_requests"),
        F.count_if(argmax_class() == HIGH_RISK).alias("n_high"),
        F.count_if(argmax_class() != F.col("in_use")).alias("n_changed"),
        F.count_if(argmax_class() > F.col("in_use")).alias("n_escalated"),
    )


def train_compare_rollout(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    progress_dir: str | None = None,
) -> DataFrame:
    """Train a `candidate`, evaluate all models on its test split, and release the best.

    Returns each model's test metrics, rank and impact on request predictions. Writes
    `risk_models.parquet` with the candidate added, `test_scores` for every model, the candidate's
    `feature_importance`, the released `model`, its `request_results`, and `comparison`.
    """
    stored_models = models.load_stored_models(spark, input_dir)
    if models.CURRENT not in stored_models:
        raise LookupError(f"risk_models has no model {models.CURRENT}")
    requests_df = requests.scorable_requests(
        read_table(spark, input_dir, "scoring_requests")
    )
    split_df = split_checkups(spark, input_dir, settings.seed)
    test_df = split_df.where(F.col("split") == TEST).drop("split")
    fit_result, test_df, requests_df = run_concurrently(
        spark,
        [
            partial(train, split_df, CHECKUPS, settings, progress_dir),
            partial(materialize, test_df),
            partial(materialize, requests_df),
        ],
    )
    with new_version(
        output_folder(spark, output_dir, "train_compare_rollout")
    ) as folder:
        models.write_models(
            stored_models | {models.CANDIDATE_MODEL_NAME: fit_result.model}, folder
        )
        registered_models = models.load_stored_models(spark, folder.path)

        def evaluate_models() -> DataFrame:
            labelled = test_df.withColumnRenamed(CHECKUPS.label, "label")
            scored = scoring.score_with_models(
                labelled, registered_models, VITALS
            ).drop(*VITALS)
            outcomes = write_table(
                with_outcome(scored, N_RISK_CLASSES), folder / "test_scores"
            )
            return materialize(metrics.rank_models(outcomes))

        candidate = registered_models[models.CANDIDATE_MODEL_NAME]
        write_candidate_importance = partial(
            write_importance, test_df, candidate, CHECKUPS, folder, settings.seed
        )
        ranked, _ = run_concurrently(
            spark, [evaluate_models, write_candidate_importance]
        )
        best_name = ranked.where("rank = 1").first().model_name
        models.save_model(registered_models[best_name], folder / "model")
        results = requests.predict_requests(
            requests_df, registered_models[best_name]
        ).withColumn("model_name", F.lit(best_name))
        metric_exprs = (
            "n AS n_test",
            "accuracy",
            "high_risk_recall",
            "rank",
            "rank = 1 AS released",
        )
        impact = _request_impact(requests_df, registered_models)
        comparison = ranked.selectExpr("model_name", *metric_exprs).join(
            impact, "model_name", "left"
        )
        tables = {
            "request_results": results,
            "comparison": comparison.fillna(0, impact.columns),
        }
        return write_tables(folder, tables)["comparison"]


def train_verify_phone_copy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    progress_dir: str | None = None,
    phone_bits: int = models.QUANTIZATION_BITS,
) -> DataFrame:
    """Train a model, export a quantized mobile model, and compare the two on every usable checkup.

    `verified` is true if their predictions match on all test rows; mismatches do not fail the job.
    Writes `model`, `phone_model`, `comparison`, and the mismatched test rows as `phone_mismatches`.
    """
    split_df = split_checkups(spark, input_dir, settings.seed)
    fit_result = train(split_df, CHECKUPS, settings, progress_dir)
    with new_version(
        output_folder(spark, output_dir, "train_verify_phone_copy")
    ) as folder:
        models.save_model(fit_result.model, folder / "model", settings)
        models.save_quantized_model(
            fit_result.model, folder / "phone_model", phone_bits
        )
        phone_probability = scoring.probability(
            models.load_model(folder / "phone_model"), VITALS
        )
        scored = scoring.score(split_df, fit_result.model, VITALS).withColumn(
            "phone_probability", phone_probability
        )
        predictions = argmax_class(), argmax_class("phone_probability")
        comparison = scored.select(
            "record_id",
            F.col(CHECKUPS.label).alias("label"),
            "split",
            "probability",
            "phone_probability",
            predictions[0].alias("prediction"),
            predictions[1].alias("phone_prediction"),
            (predictions[0] != predictions[1]).alias("mismatch"),
        )
        comparison = write_table(comparison, folder / "comparison")
        test_mismatches = comparison.where(F.col("mismatch") & (F.col("split") == TEST))
        verified = write_table(test_mismatches, folder / "phone_mismatches").isEmpty()
    return comparison.withColumn("verified", F.lit(verified))
