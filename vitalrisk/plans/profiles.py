"""Data profiling jobs for exploring a labelled table before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalrisk.operators import profiling
from vitalrisk.operators.classes import count_classes
from vitalrisk.operators.correlation import vector_correlations
from vitalrisk.operators.distributions import (
    BOX_PLOT_COLUMNS,
    summarize,
    to_values_table,
)
from vitalrisk.operators.records import unpivot_readings
from vitalrisk.plans.reports import write_checkup_profile
from vitalrisk.sources.outputs import new_version, output_folder
from vitalrisk.sources.tables import read_table
from vitalrisk.spec import CHECKUPS, CLINICAL_RANGES, EMBEDDINGS, VITALS


def _read_checkups(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "checkups")


def class_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the checkups per risk level."""
    return count_classes(_read_checkups(spark, input_dir), CHECKUPS)


def describe_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each vital's count, mean, standard deviation, min, max and exact quartiles."""
    return profiling.Profile(_read_checkups(spark, input_dir), CHECKUPS).description()


def feature_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per vital and risk class."""
    return profiling.Profile(_read_checkups(spark, input_dir), CHECKUPS).box_stats()


def feature_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find box plot outliers per vital and risk class, such as readings in the wrong unit."""
    return profiling.Profile(_read_checkups(spark, input_dir), CHECKUPS).outliers()


def feature_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a kernel density estimate per vital and risk class on a 100-point grid."""
    return profiling.Profile(_read_checkups(spark, input_dir), CHECKUPS).densities()


def correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations among the vitals and the risk level."""
    return profiling.correlations(_read_checkups(spark, input_dir), CHECKUPS)


def class_range_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how well the synthetic cohort's clinical ranges cover the recorded checkups."""
    return profiling.audit_ranges(
        _read_checkups(spark, input_dir), CHECKUPS, CLINICAL_RANGES
    )


def clinic_profile_approx(
    spark: SparkSession, input_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Compute approximate statistics per vital and clinic, to spot sites whose readings differ."""
    checkups = read_table(spark, input_dir, "checkups", "clinic_id")
    return profiling.approx_group_profiles(checkups, VITALS, ["clinic_id"], rank_error)


def describe_continuous(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact statistics of the potentially high-cardinality measures in `lineitem`."""
    line_items = read_table(spark, input_dir, "lineitem")
    values = to_values_table(
        unpivot_readings(line_items, line_items.columns), ["position"]
    )
    return profiling.describe(values, line_items.columns)


def box_stats_skewed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact box plot statistics of `value` per event type, for any number of types."""
    events = read_table(spark, input_dir, "events").where("event_type IS NOT NULL")
    return summarize(to_values_table(events, ["event_type"]), ["event_type"]).select(
        "event_type", *BOX_PLOT_COLUMNS
    )


def correlation_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of the 64 embedding dimensions, to find redundant features."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return vector_correlations(embeddings, "embedding", len(EMBEDDINGS.features))


def profile_cohort(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profile tables for the checkups, and return one overview row per vital.

    Writes `class_counts`, `feature_stats`, `feature_boxes`, `feature_densities`, `correlations`
    and `overview`.
    """
    checkups = read_table(spark, input_dir, "checkups")
    with new_version(output_folder(spark, output_dir, "profile_cohort")) as folder:
        return write_checkup_profile(checkups, folder)
