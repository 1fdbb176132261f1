"""Generate synthetic labelled datasets of any size, for working without patient data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.functions.draws import uniform
from vitalrisk.functions.values import constant
from vitalrisk.spec import CHECKUPS, CLINICAL_RANGES, SEED, FeatureRanges

ROWS_PER_TASK = 4_000_000


def draw_cohort(
    spark: SparkSession,
    rows_per_class: int,
    ranges: Mapping[str, FeatureRanges] = CLINICAL_RANGES,
    label: str = CHECKUPS.label,
    seed: int = SEED,
) -> DataFrame:
    """Generate a class-balanced cohort with `row_id`, feature and label columns.

    Each feature is sampled uniformly from its class's range. Values depend only on the seed and
    `row_id`, so the output is deterministic regardless of partitioning.
    """
    class_counts = {len(feature.by_class) for feature in ranges.values()}
    if len(class_counts) != 1:
        raise ValueError("every feature needs one range per class")
    if rows_per_class < 0:
        raise ValueError("rows_per_class must not be negative")
    n_rows = rows_per_class * class_counts.pop()
    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)
    labelled = spark.range(0, n_rows, 1, n_partitions).select(
        F.col("id").alias("row_id"),
        F.expr(f"int(id div {rows_per_class})").alias(label),
    )
    features = [
        _draw(name, feature, label, seed).alias(name)
        for name, feature in ranges.items()
    ]
    return labelled.select("row_id", *features, label)


def _draw(name: str, feature: FeatureRanges, label: str, seed: int) -> Column:
    low = F.get(constant([low for low, _ in feature.by_class], "array<double>"), label)
    width = F.get(
        constant([high - low for low, high in feature.by_class], "array<double>"), label
    )
    fraction = uniform("row_id", seed, f"cohort {name}")
    if feature.decimals == 0:
        return F.floor(low + fraction * (width + 1)).cast("int")
    scale = 10**feature.decimals
    return F.rint((low + fraction * width) * scale) / scale
