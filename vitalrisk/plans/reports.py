"""Writers for the report tables shared by several jobs. Each table holds one chart's data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitalrisk.operators import confidence, importance, metrics, roc
from vitalrisk.operators.classes import count_classes
from vitalrisk.operators.predictions import get_valid_outcomes
from vitalrisk.operators.profiling import Profile, correlations
from vitalrisk.operators.scoring import Scorer, score_labelled
from vitalrisk.runtime import run_concurrently, materialize
from vitalrisk.sources.files import Folder
from vitalrisk.sources.outputs import write_table, write_tables
from vitalrisk.spec import CHECKUPS, TableSpec


def write_profile(
    df: DataFrame,
    profile: Profile,
    spec: TableSpec,
    folder: Folder,
    class_counts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the class counts, feature distributions and feature correlations."""
    return write_tables(
        folder,
        {
            "correlations": correlations(df, spec),
            "class_counts": (
                count_classes(df, spec) if class_counts is None else class_counts
            ),
            "feature_stats": profile.description,
            "feature_boxes": profile.box_stats,
            "feature_densities": profile.densities,
        },
    )


def write_checkup_profile(checkups: DataFrame, folder: Folder) -> DataFrame:
    """Write the profile tables for `checkups`, and return `overview`, with one row per vital."""
    profile = Profile(checkups, CHECKUPS)
    mean_columns = ("mean_low", "mean_moderate", "mean_high")
    write_task = partial(write_profile, checkups, profile, CHECKUPS, folder)
    tables, row_count = run_concurrently(folder.spark, [write_task, checkups.count])
    label_correlations = tables["correlations"].where(F.col("col_a") == CHECKUPS.label)
    overview = (
        tables["feature_stats"]
        .join(profile.class_means(mean_columns), "feature", "left")
        .join(
            label_correlations.selectExpr("col_b AS feature", "r AS r_label"), "feature"
        )
        .withColumn("n_missing", row_count - F.col("n"))
    )
    stat_columns = (
        "n",
        "n_missing",
        "mean",
        "std",
        "min",
        "median",
        "max",
        *mean_columns,
        "r_label",
    )
    return write_table(overview.select("feature", *stat_columns), folder / "overview")


def write_evaluation(
    rows: DataFrame,
    model: Scorer,
    spec: TableSpec,
    folder: Folder,
    scores: str = "scores",
    with_confidence: bool = False,
) -> dict[str, DataFrame]:
    """Score usable rows into the `scores` table; write quality, report, confusion and ROC tables.

    The last class is treated as high risk. `with_confidence` adds confidence histograms and box plot
    statistics of the probabilities. An `Observation` collects the row count and confidence range
    while the scores are written, so all outputs except ROC and box plots then share a single scan.
    """
    n_classes = spec.n_classes
    observation = Observation()
    observed = score_labelled(rows, model, spec).observe(
        observation, F.count("*").alias("rows"), *confidence.confidence_range_aggs()
    )
    scored = write_table(observed, folder / scores)

    def write_metrics() -> dict[str, DataFrame]:
        bins = confidence.ConfidenceBins.between(observation.get)
        outcome_stats = materialize(
            metrics.aggregate_outcomes(
                get_valid_outcomes(scored, n_classes), bins.place()
            )
        )
        confusion_matrix = metrics.confusion(outcome_stats, n_classes, "rows")
        tables = {
            "quality": metrics.quality(
                outcome_stats, high_risk=n_classes - 1, weight="rows"
            ),
            "confusion": confusion_matrix,
            "confusion_normalized": metrics.with_share(confusion_matrix),
            "report": metrics.report(confusion_matrix, spec.class_names),
        }
        if with_confidence:
            tables["confidence_histograms"] = bins.histograms(outcome_stats)
        return write_tables(folder, tables)

    def write_roc() -> dict[str, DataFrame]:
        steps = roc.exact_steps(scored, n_classes, observation.get["rows"])
        points = materialize(roc.curve_points(steps, n_classes, merge_equal=True))
        tables = {
            "roc_curves": roc.drop_intermediate_points(points),
            "roc_areas": roc.compute_auc_from_points(points),
        }
        return write_tables(folder, tables)

    def write_box_stats() -> dict[str, DataFrame]:
        return write_tables(
            folder,
            {"probability_boxes": confidence.probability_boxes(scored, n_classes)},
        )

    results = run_concurrently(
        folder.spark, [write_metrics, write_roc, *[write_box_stats] * with_confidence]
    )
    return {scores: scored} | {
        name: df for result in results for name, df in result.items()
    }


def write_importance(
    rows: DataFrame, model: Scorer, spec: TableSpec, folder: Folder, seed: int
) -> DataFrame:
    """Rank features by permutation importance on usable rows, and write `feature_importance`."""
    accuracy_drops = importance.compute_accuracy_drops(
        rows, {"model": model}, spec, seed
    )
    ranked = importance.rank_features(accuracy_drops, spec.features).drop("model_name")
    return write_table(ranked, folder / "feature_importance")
