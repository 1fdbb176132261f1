"""Class counts and weights that correct for class imbalance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.functions.values import is_valid_class, name_at
from vitalrisk.runtime import create_local_df
from vitalrisk.spec import TableSpec


def count_classes(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return `label`, `name` and `n` per class, including empty classes and unknown labels."""
    labels = df.where(F.isnotnull(spec.label)).select(spec.label, F.lit(1))
    zero_counts = [(c, 0) for c in range(spec.n_classes)]
    counts = create_local_df(df.sparkSession, zero_counts, "label int, n int").union(
        labels
    )
    counts = counts.groupBy("label").agg(F.sum("n").alias("n"))
    return counts.select("label", name_at(spec.class_names, "label").alias("name"), "n")


def class_counts_from_sizes(
    spark: SparkSession, sizes: Mapping[int, int], spec: TableSpec
) -> DataFrame:
    """Build the `count_classes` result for valid rows from precomputed `class_sizes`."""
    rows = [(c, name, sizes.get(c, 0)) for c, name in enumerate(spec.class_names)]
    return create_local_df(spark, rows, "label int, name string, n bigint")


def class_sizes(df: DataFrame, spec: TableSpec) -> dict[int, int]:
    """Return the row count of each valid class present in `df`."""
    valid_df = df.where(is_valid_class(spec.label, spec.n_classes))
    return {
        int(c): n for c, n in sorted(valid_df.groupBy(spec.label).count().collect())
    }


def balanced_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return weights that give each class present the same total, with a mean row weight of 1."""
    return {c: sum(sizes.values()) / (len(sizes) * n) for c, n in sizes.items()}


def compute_class_weights(train_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return `label`, `n` and the balanced `weight` of each class in the training data."""
    return class_weights_from_sizes(train_df.sparkSession, class_sizes(train_df, spec))


def class_weights_from_sizes(
    spark: SparkSession, sizes: Mapping[int, int]
) -> DataFrame:
    rows = [(c, sizes[c], weight) for c, weight in balanced_weights(sizes).items()]
    return create_local_df(spark, rows, "label int, n bigint, weight double")


def with_class_weight(
    df: DataFrame, weights: DataFrame, spec: TableSpec, is_train: Column
) -> DataFrame:
    """Add the `weight` from `compute_class_weights` where `is_train` is true, otherwise null."""
    class_weights = weights.select(F.col("label").alias("_class"), "weight")
    keyed = df.withColumn("_class", F.when(is_train, F.col(spec.label)))
    return keyed.join(F.broadcast(class_weights), "_class", "left").drop("_class")
