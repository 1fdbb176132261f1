"""Reports on the registry, epoch logs and scores of past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.functions.values import finite_or_null
from vitalrisk.operators import epochs, roc
from vitalrisk.operators.predictions import class_scores, with_outcome
from vitalrisk.operators.ranges import RangePartitioner
from vitalrisk.operators.splitting import SPLITS, TEST, split_counts
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import N_RISK_CLASSES

# Deduplication key for `run_scores`: rows with the same key are exact duplicates.
SCORE_KEY = ("run_id", "record_id")


def _read_epochs(spark: SparkSession, input_dir: str) -> DataFrame:
    return epochs.get_latest_epochs(read_table(spark, input_dir, "epoch_logs"))


def split_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row count and percentage of each split, plus the total, for each run."""
    scores = read_table(spark, input_dir, "run_scores")
    return split_counts(scores.select(*SCORE_KEY, "split").distinct(), ["run_id"])


def history_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the epoch count, best validation metrics and best epoch for each logged run."""
    return epochs.summarize_history(_read_epochs(spark, input_dir))


def early_stopping_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay early stopping on each logged run, reporting epochs saved and missed improvements."""
    return epochs.replay_early_stopping(_read_epochs(spark, input_dir))


def lr_schedule_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each logged learning rate with the rate expected from the schedule."""
    runs = read_table(spark, input_dir, "training_runs")
    return epochs.audit_rates(_read_epochs(spark, input_dir), runs)


def overfit_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each run's training loss kept falling while its validation loss rose."""
    return epochs.find_overfitting(_read_epochs(spark, input_dir))


def run_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return split sizes, epochs, best validation accuracy and test metrics per registered run."""
    is_test = F.col("split") == TEST
    outcomes = with_outcome(
        read_table(spark, input_dir, "run_scores"), N_RISK_CLASSES
    ).select(
        *SCORE_KEY,
        "split",
        F.when(is_test, F.col("correct").cast("int")).alias("hit"),
        F.when(is_test, F.col("cross_entropy")).alias("cross_entropy"),
    )
    count_exprs = {"n_total": F.count("*")} | {
        f"n_{s}": F.count_if(F.col("split") == s) for s in SPLITS
    }
    run_metrics = (
        outcomes.distinct()
        .groupBy("run_id")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.avg("hit").alias("test_accuracy"),
            F.avg("cross_entropy").alias("log_loss"),
        )
    )
    return (
        read_table(spark, input_dir, "training_runs")
        .join(run_metrics, "run_id", "left")
        .join(history_summary(spark, input_dir), "run_id", "left")
        .withColumn("test_loss", F.col("log_loss") + finite_or_null("l2_penalty"))
        .select(
            "run_id",
            *count_exprs,
            "epochs_run",
            "best_val_accuracy",
            "test_accuracy",
            "test_loss",
        )
        .fillna(0, [*count_exprs, "epochs_run"])
    )


def roc_auc_by_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per class on each run's test split."""
    test_df = read_table(spark, input_dir, "run_scores").where(F.col("split") == TEST)
    # Duplicates do not hurt partition balance, so compute range boundaries without deduplicating.
    partitioner = RangePartitioner.balanced(
        class_scores(test_df, N_RISK_CLASSES), ["run_id", "class_id"], ["score"]
    )
    scores = class_scores(test_df.dropDuplicates(list(SCORE_KEY)), N_RISK_CLASSES)
    return roc.compute_auc(roc.score_steps(scores, ["run_id"], partitioner), ["run_id"])
