"""Jobs that run, compare, explain and export model releases.

If `model_dir` (a training job's output folder) is set, the model exported there is used instead of
the stored `model_name`. Jobs that run over all stored models also include it as `candidate`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.functions.probabilities import class_probability_columns
from vitalrisk.functions.values import all_finite, constant
from vitalrisk.learning.refitting import STEPS_SCHEMA, refit
from vitalrisk.learning.settings import L2
from vitalrisk.operators import importance, metrics, scoring
from vitalrisk.operators.predictions import with_outcome
from vitalrisk.plans.inputs import usable_checkups
from vitalrisk.plans.reports import write_evaluation
from vitalrisk.runtime import create_local_df
from vitalrisk.sources import models
from vitalrisk.sources.outputs import new_version, output_folder, write_table
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import (
    CHECKUPS,
    HIGH_RISK,
    N_RISK_CLASSES,
    RISK_NAMES,
    RISK_PROBABILITIES,
    SEED,
    VITALS,
)


def predict_proba(
    spark: SparkSession,
    input_dir: str,
    model_name: str = models.CURRENT,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the three class probabilities per checkup; null unless all vitals are finite."""
    model = models.resolve_model(spark, input_dir, model_name, model_dir)
    scored = scoring.score(read_table(spark, input_dir, "checkups"), model, VITALS)
    return scored.select("record_id", *class_probability_columns(RISK_PROBABILITIES))


def compare_models(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate all stored models on the same checkups, ranking them by high-risk recall first."""
    models_by_name = models.load_models_to_compare(spark, input_dir, model_dir)
    labelled = usable_checkups(spark, input_dir).withColumnRenamed(
        CHECKUPS.label, "label"
    )
    outcomes = with_outcome(
        scoring.score_with_models(labelled, models_by_name, VITALS), N_RISK_CLASSES
    )
    penalties = {
        name: model.network.penalty(L2) for name, model in models_by_name.items()
    }
    penalty = constant(penalties, "map<string, double>")[F.col("model_name")]
    return metrics.rank_models(outcomes).select(
        *("model_name", "n", "accuracy", "grade", "high_risk_recall", "log_loss"),
        (F.col("log_loss") + penalty).alias("loss"),
        "rank",
    )


def permutation_importance(
    spark: SparkSession,
    input_dir: str,
    model_name: str = models.CURRENT,
    seed: int = SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the drop in a model's accuracy when each vital is permuted."""
    models_by_name = {
        model_name: models.resolve_model(spark, input_dir, model_name, model_dir)
    }
    accuracy_drops = importance.compute_accuracy_drops(
        usable_checkups(spark, input_dir), models_by_name, CHECKUPS, seed
    )
    return accuracy_drops.drop("model_name")


def rank_importance(
    spark: SparkSession, input_dir: str, seed: int = SEED, model_dir: str | None = None
) -> DataFrame:
    """Rank the vitals by permutation importance for each stored model."""
    models_by_name = models.load_models_to_compare(spark, input_dir, model_dir)
    accuracy_drops = importance.compute_accuracy_drops(
        usable_checkups(spark, input_dir), models_by_name, CHECKUPS, seed
    )
    return importance.rank_features(accuracy_drops, VITALS).drop("n", "permuted")


def evaluate_saved_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = models.CURRENT,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the usable checkups with a saved model, and return per-class and overall metrics.

    Writes `scores`, `quality`, `report`, `confusion`, `confusion_normalized`, `roc_curves`,
    `roc_areas`, `confidence_histograms`, `probability_boxes` and `summary`.
    """
    model = models.resolve_model(spark, input_dir, model_name, model_dir)
    checkups = usable_checkups(spark, input_dir)
    with new_version(
        output_folder(spark, output_dir, "evaluate_saved_model")
    ) as folder:
        tables = write_evaluation(
            checkups, model, CHECKUPS, folder, with_confidence=True
        )
        overall = tables["quality"].first()
        class_auc = tables["roc_areas"].selectExpr("class_id AS label", "auc")
        summary = metrics.class_metrics(tables["confusion"], RISK_NAMES).join(
            class_auc, "label"
        )
        metric_columns = {
            "accuracy": F.lit(overall.accuracy).cast("double"),
            "grade": F.lit(overall.grade).cast("string"),
            "loss": F.lit(overall.log_loss) + model.network.penalty(L2),
        }
        return write_table(summary.withColumns(metric_columns), folder / "summary")


def verify_model_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = models.CURRENT,
    phone_copy: str = models.COMPACT,
    model_dir: str | None = None,
) -> DataFrame:
    """Export a model, and check that the export and the mobile model match its predictions.

    Compares every checkup with six finite vitals. Returns one row for the `reloaded` export and one
    for the mobile model, which is the stored model `phone_copy` or, if `model_dir` is set, the
    original quantized to 8 bits. Writes `model`, `mismatches` and `summary`.
    """
    if model_dir:
        model = models.resolve_model(spark, input_dir, model_name, model_dir)
        mobile_model = model.quantized(models.QUANTIZATION_BITS)
    else:
        stored_models = models.load_stored_models(
            spark, input_dir, model_name, phone_copy
        )
        model = stored_models[model_name]
        mobile_model = stored_models[phone_copy]
    complete_checkups = read_table(spark, input_dir, "checkups").where(
        all_finite(*VITALS)
    )
    with new_version(output_folder(spark, output_dir, "verify_model_export")) as folder:
        models.save_model(model, folder / "model")
        candidate_models = {
            "reloaded": models.load_model(folder / "model"),
            phone_copy: mobile_model,
        }
        disagreements = scoring.find_disagreements(
            complete_checkups, model, candidate_models, CHECKUPS
        )
        mismatches = write_table(disagreements, folder / "mismatches")
        candidates = create_local_df(
            spark, [(name,) for name in candidate_models], "candidate string"
        )
        summary = (
            mismatches.unionByName(candidates, allowMissingColumns=True)
            .groupBy("candidate")
            .agg(
                F.lit(complete_checkups.count()).cast("bigint").alias("n"),
                F.expr("count(record_id) AS mismatches"),
                F.expr(
                    f"count_if(original_prediction = {HIGH_RISK}) AS high_risk_lost"
                ),
                F.expr("count(record_id) = 0 AS verified"),
            )
        )
        return write_table(summary, folder / "summary")


def quantization_impact(
    spark: SparkSession,
    input_dir: str,
    model_name: str = models.CURRENT,
    widths: Sequence[int] = (8, 6, 4),
    model_dir: str | None = None,
) -> DataFrame:
    """Measure how quantizing a model's kernels for mobile affects predictions at each bit width.

    Over all checkups with six finite vitals, reports prediction `mismatches` against the
    full-precision model, how many lose a high-risk alert, and the maximum change in any probability.
    """
    model = models.resolve_model(spark, input_dir, model_name, model_dir)
    quantized_models = {str(bits): model.quantized(bits) for bits in widths}
    complete_checkups = read_table(spark, input_dir, "checkups").where(
        all_finite(*VITALS)
    )
    is_mismatch = "original_prediction != candidate_prediction"
    return (
        scoring.compare_predictions(
            complete_checkups, model, quantized_models, CHECKUPS
        )
        .groupBy(F.col("candidate").cast("int").alias("bits"))
        .agg(
            F.count("*").alias("n"),
            F.expr(f"count_if({is_mismatch}) AS mismatches"),
            F.expr(
                f"count_if({is_mismatch} AND original_prediction = {HIGH_RISK}) AS high_risk_lost"
            ),
            F.max("shift").alias("max_shift"),
        )
    )


def refit_saved_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_name: str = models.PREVIOUS,
    steps: int = 20,
    model_dir: str | None = None,
) -> DataFrame:
    """Fine-tune an outdated stored model on the current checkups, and return per-step metrics.

    Writes `model` and `steps`. The stored model is not modified.
    """
    base_model = models.resolve_model(spark, input_dir, model_name, model_dir)
    model, step_metrics = refit(
        usable_checkups(spark, input_dir), CHECKUPS, base_model, steps
    )
    with new_version(output_folder(spark, output_dir, "refit_saved_model")) as folder:
        models.save_model(model, folder / "model")
        return write_table(
            create_local_df(spark, step_metrics, STEPS_SCHEMA), folder / "steps"
        )
