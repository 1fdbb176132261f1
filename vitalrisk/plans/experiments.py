"""Training jobs: single runs, a baseline, tuning, cross-validation and checkpoint recovery."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.functions.probabilities import argmax_class, class_probability_columns
from vitalrisk.learning.settings import TrainingSchedule, TrainingSettings
from vitalrisk.learning.training import train, training_set
from vitalrisk.operators import metrics, splitting
from vitalrisk.operators.predictions import get_valid_outcomes, with_outcome
from vitalrisk.operators.records import usable_rows
from vitalrisk.operators.scoring import Scorer, score_labelled, score_with_models
from vitalrisk.plans.inputs import split_checkups, usable_checkups
from vitalrisk.runtime import run_concurrently, create_local_df
from vitalrisk.sources.models import load_model, save_model
from vitalrisk.sources.outputs import (
    new_version,
    output_folder,
    write_table,
    write_tables,
)
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import (
    CHECKUPS,
    EMBEDDINGS,
    N_RISK_CLASSES,
    RISK_PROBABILITIES,
    VITALS,
    TableSpec,
)

# The schedule monitors training loss so that the baseline depends only on the training set.
PLAIN = TrainingSettings(
    dropout=(0.0, 0.0),
    batch_norm=False,
    l2=0.0,
    class_weighted=False,
    learning_rate=0.003,
    schedule=TrainingSchedule(monitor="loss"),
    restore_best=False,
)
TUNING_SCHEMA = (
    "learning_rate double, weighted boolean, n_val bigint, val_loss double, val_accuracy double, "
    "val_high_risk_recall double, chosen boolean, test_accuracy double"
)


def _filter_split(rows: DataFrame, split: str) -> DataFrame:
    return rows.where(F.col("split") == split)


def _flatten_scores(df: DataFrame, group_col: str) -> DataFrame:
    prediction = argmax_class().alias("prediction")
    return df.select(
        "record_id",
        "label",
        group_col,
        *class_probability_columns(RISK_PROBABILITIES),
        prediction,
    )


def _test_outcomes(rows: DataFrame, model: Scorer, spec: TableSpec) -> DataFrame:
    return with_outcome(
        score_labelled(_filter_split(rows, splitting.TEST), model, spec), spec.n_classes
    )


def _test_report(rows: DataFrame, model: Scorer, spec: TableSpec) -> DataFrame:
    confusion_df = metrics.confusion(_test_outcomes(rows, model, spec), spec.n_classes)
    return metrics.report(confusion_df, spec.class_names)


def train_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    progress_dir: str | None = None,
) -> DataFrame:
    """Train the risk model, and return the saved model's probabilities for every valid checkup.

    Writes `model` and `history`. If `progress_dir` is set, training is checkpointed there after
    each epoch, and a restarted job resumes from the checkpoint.
    """
    df = split_checkups(spark, input_dir, settings.seed)
    fit = train(df, CHECKUPS, settings, progress_dir)
    with new_version(output_folder(spark, output_dir, "train_classifier")) as folder:
        save_model(fit.model, folder / "model", settings)
        write_table(fit.history(spark), folder / "history")
    return _flatten_scores(
        score_labelled(df, load_model(folder / "model"), CHECKUPS), "split"
    )


def training_history(
    spark: SparkSession, input_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train the risk model, and return its learning curves and per-epoch learning rate."""
    return train(
        split_checkups(spark, input_dir, settings.seed), CHECKUPS, settings
    ).history(spark)


def baseline_classifier_report(
    spark: SparkSession, input_dir: str, settings: TrainingSettings = PLAIN
) -> DataFrame:
    """Return the test report of a baseline without class weights, dropout, batch norm or L2."""
    df = split_checkups(spark, input_dir, settings.seed)
    return _test_report(df, train(df, CHECKUPS, settings).model, CHECKUPS)


def train_any_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Split, scale, train and evaluate on `embeddings`, a table of 64 features and ten classes.

    Only the `TableSpec` differs from the checkups pipeline. Writes `model`, `history` and `report`.
    """
    spec = EMBEDDINGS
    valid_df = usable_rows(read_table(spark, input_dir, "embeddings"), spec)
    split_df = splitting.with_stratified_split(valid_df, spec, seed=settings.seed)
    fit = train(split_df, spec, settings)
    with new_version(output_folder(spark, output_dir, "train_any_table")) as folder:
        save_model(fit.model, folder / "model", settings)
        tables = {
            "history": fit.history(spark),
            "report": _test_report(split_df, fit.model, spec),
        }
        return write_tables(folder, tables)["report"]


def tune_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    rates: Sequence[float] = (0.001, 0.01),
) -> DataFrame:
    """Grid search the learning rates with and without class weights, and return one row per trial.

    Selects the lowest validation loss, breaking ties by lower rate, then by using class weights.
    Only the best model is evaluated on the test set. Writes it as `model`, along with `trials`.
    """
    df = split_checkups(spark, input_dir, settings.seed)
    param_grid = [
        replace(settings, learning_rate=rate, class_weighted=weighted)
        for rate in sorted(rates)
        for weighted in (True, False)
    ]
    with training_set(df, CHECKUPS, settings) as dataset:
        fits = run_concurrently(
            spark, [partial(dataset.fit, trial) for trial in param_grid]
        )
    fits = {f"trial {i}": fit for i, fit in enumerate(fits)}

    val_df = _filter_split(df, splitting.VAL).withColumnRenamed(CHECKUPS.label, "label")
    scored_df = score_with_models(
        val_df, {name: fit.model for name, fit in fits.items()}, VITALS
    )
    quality_df = metrics.quality(
        with_outcome(scored_df, N_RISK_CLASSES), ["model_name"]
    )
    val_metrics = {row.model_name: row for row in quality_df.collect()}
    val_losses = {
        name: val_metrics[name].log_loss + fit.penalty for name, fit in fits.items()
    }
    best_fit = fits[min(val_losses, key=val_losses.get)]
    test_metrics = metrics.quality(_test_outcomes(df, best_fit.model, CHECKUPS)).first()
    trials = [
        (
            fit.settings.learning_rate,
            fit.settings.class_weighted,
            val_metrics[name].n,
            val_losses[name],
            val_metrics[name].accuracy,
            val_metrics[name].high_risk_recall,
            fit is best_fit,
            test_metrics.accuracy if fit is best_fit else None,
        )
        for name, fit in fits.items()
    ]
    with new_version(output_folder(spark, output_dir, "tune_classifier")) as folder:
        save_model(best_fit.model, folder / "model", best_fit.settings)
        return write_table(
            create_local_df(spark, trials, TUNING_SCHEMA), folder / "trials"
        )


def cross_validate_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    folds: int = 3,
) -> DataFrame:
    """Return out-of-fold predictions for all valid checkups, fitting a model and scaler per fold.

    Writes `predictions`, and `fold_quality` with each fold's accuracy and high-risk recall.
    """
    df = splitting.with_folds(
        usable_checkups(spark, input_dir), CHECKUPS, folds, settings.seed
    )

    def score_fold(fold: int) -> DataFrame:
        train_df = df.where(F.col("fold") != fold)
        train_df = splitting.with_stratified_split(
            train_df, CHECKUPS, test=0, seed=settings.seed
        )
        model = train(train_df, CHECKUPS, settings).model
        return score_labelled(df.where(F.col("fold") == fold), model, CHECKUPS)

    scored_dfs = run_concurrently(
        spark, [partial(score_fold, fold) for fold in range(folds)]
    )
    with new_version(
        output_folder(spark, output_dir, "cross_validate_classifier")
    ) as folder:
        predictions_df = write_table(
            reduce(DataFrame.union, scored_dfs), folder / "predictions"
        )
        quality_df = metrics.quality(
            get_valid_outcomes(predictions_df, N_RISK_CLASSES), ["fold"]
        )
        write_table(
            quality_df.select("fold", *metrics.SCREENING_COLUMNS),
            folder / "fold_quality",
        )
    return _flatten_scores(predictions_df, "fold")


def resume_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = TrainingSettings(max_epochs=6),
    pause_after: int = 3,
) -> DataFrame:
    """Exercise checkpoint recovery, and return the histories of a `straight` and a `resumed` run.

    The resumed run rereads the input, restores the checkpoint of its last completed epoch, and
    produces the same result as the uninterrupted run. Writes each run's `progress` and `model`.
    """

    def run(name: str, *stop_epochs: int | None) -> DataFrame:
        for stop_epoch in stop_epochs:
            df = split_checkups(spark, input_dir, settings.seed)
            fit = train(
                df, CHECKUPS, settings, (folder / name / "progress").path, stop_epoch
            )
        save_model(fit.model, folder / name / "model", settings)
        return fit.history(spark).select(F.lit(name).alias("run"), "*")

    with new_version(output_folder(spark, output_dir, "resume_training")) as folder:
        runs = [
            partial(run, "straight", None),
            partial(run, "resumed", pause_after, None),
        ]
        return reduce(DataFrame.union, run_concurrently(spark, runs))
