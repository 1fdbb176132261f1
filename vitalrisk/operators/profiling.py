"""Feature profiling for labelled data, overall and per class."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrisk.functions.values import finite_or_null, class_or_null
from vitalrisk.operators.correlation import column_correlations
from vitalrisk.operators.density import kernel_density
from vitalrisk.operators.distributions import (
    BOX_PLOT_COLUMNS,
    SUMMARY_COLUMNS,
    sketched_summary,
    summarize,
    aggregate_value_counts,
    to_values_table,
)
from vitalrisk.operators.records import with_feature_names, unpivot_readings
from vitalrisk.runtime import materialize, create_local_df
from vitalrisk.spec import FeatureRanges, TableSpec

FEATURE_CLASS_KEYS = ("position", "label")


def describe(values: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute exact summary statistics per feature from a values table grouped by `position`."""
    positions = values.sparkSession.range(len(features), numPartitions=1).toDF(
        "position"
    )
    stats = positions.join(
        F.broadcast(summarize(values, ["position"])), "position", "left"
    )
    return with_feature_names(
        stats.select("position", *SUMMARY_COLUMNS).fillna(0, "n"), features
    )


def count_readings(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count occurrences of each finite value per feature and label. Unknown labels become null."""
    label = class_or_null(spec.label, spec.n_classes).alias("label")
    return aggregate_value_counts(
        to_values_table(unpivot_readings(df, spec.features, label), FEATURE_CLASS_KEYS),
        FEATURE_CLASS_KEYS,
    )


class Profile:
    """Feature distributions computed from a single scan of a table."""

    def __init__(self, df: DataFrame, spec: TableSpec):
        self._df, self._spec = df, spec
        self._features = spec.features
        self._values = materialize(count_readings(df, spec))
        self._labelled = self._values.where("label IS NOT NULL")
        self._summary = None
        self._summarizing = threading.Lock()

    def description(self) -> DataFrame:
        """Return each feature's overall count, mean, standard deviation, min, max and quartiles."""
        return describe(self._values, self._features)

    def box_stats(self) -> DataFrame:
        """Return quartiles, whiskers and the outlier count per feature and class."""
        return with_feature_names(
            self._class_summary.select(*FEATURE_CLASS_KEYS, *BOX_PLOT_COLUMNS),
            self._features,
        )

    def outliers(self) -> DataFrame:
        """Return readings outside the whiskers, with their row keys. Requires a second scan."""
        spec = self._spec
        label = class_or_null(spec.label, spec.n_classes).alias("label")
        whiskers = self._class_summary.select(
            *FEATURE_CLASS_KEYS, "whisker_lo", "whisker_hi"
        )
        joined = unpivot_readings(self._df, spec.features, spec.key, label).join(
            F.broadcast(whiskers), list(FEATURE_CLASS_KEYS)
        )
        outliers_df = joined.where("value < whisker_lo OR value > whisker_hi")
        return with_feature_names(
            outliers_df.select(
                spec.key, *FEATURE_CLASS_KEYS, "value", "whisker_lo", "whisker_hi"
            ),
            spec.features,
        )

    def densities(self) -> DataFrame:
        """Return a kernel density estimate per feature and class."""
        curves = kernel_density(self._labelled, self._class_summary, FEATURE_CLASS_KEYS)
        return with_feature_names(curves, self._features)

    def class_means(self, class_names: Sequence[str]) -> DataFrame:
        """Return one row per feature, with per-class means in columns named by `class_names`."""
        weights = {
            name: f"if(label = {c}, weight, NULL)" for c, name in enumerate(class_names)
        }
        means = [
            F.expr(f"sum({w} * value) / sum({w})").alias(name)
            for name, w in weights.items()
        ]
        return with_feature_names(
            self._labelled.groupBy("position").agg(*means), self._features
        )

    @property
    def _class_summary(self) -> DataFrame:
        """Statistics per feature and class, computed only once even under concurrent access."""
        with self._summarizing:
            if self._summary is None:
                self._summary = summarize(self._labelled, FEATURE_CLASS_KEYS)
        return self._summary


def correlations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute pairwise feature and label correlations over finite values and valid labels."""
    columns = {name: finite_or_null(name) for name in spec.features}
    return column_correlations(
        df, columns | {spec.label: class_or_null(spec.label, spec.n_classes)}
    )


def audit_ranges(
    df: DataFrame, spec: TableSpec, ranges: Mapping[str, FeatureRanges]
) -> DataFrame:
    """Count readings below, within and above the expected range for each feature and class."""
    bounds = [
        (position, label, float(low), float(high))
        for position, name in enumerate(spec.features)
        for label, (low, high) in enumerate(ranges[name].by_class)
    ]
    bounds = create_local_df(
        df.sparkSession, bounds, "position int, label int, lo double, hi double"
    )
    joined = count_readings(df, spec).join(
        F.broadcast(bounds), list(FEATURE_CLASS_KEYS)
    )
    counts = (
        joined.unionByName(bounds, allowMissingColumns=True)
        .groupBy(*FEATURE_CLASS_KEYS)
        .agg(
            F.expr("sum(if(value < lo, weight, 0)) AS n_below"),
            F.expr("sum(if(value BETWEEN lo AND hi, weight, 0)) AS n_inside"),
            F.expr("sum(if(value > hi, weight, 0)) AS n_above"),
        )
        .withColumn(
            "share_inside", F.expr("try_divide(n_inside, n_below + n_inside + n_above)")
        )
    )
    return with_feature_names(counts, spec.features)


def approx_group_profiles(
    df: DataFrame, features: Sequence[str], by: Sequence[str], rank_error: float
) -> DataFrame:
    """Profile each feature across many groups in a single pass, using approximate quartiles."""
    cleaned = df.select(
        *by, *[finite_or_null(name).cast("double").alias(name) for name in features]
    )
    sketches = [sketched_summary(F.col(name), rank_error) for name in features]
    wide_df = cleaned.groupBy(*by).agg(F.array(*sketches).alias("summaries"))
    long_df = wide_df.select(
        *by, F.posexplode("summaries").alias("position", "summary")
    )
    return with_feature_names(
        long_df.select(*by, "position", "summary.*").where("n > 0"), features
    )
