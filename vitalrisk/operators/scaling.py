"""Feature standardisation using training set statistics."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrisk.functions.values import to_double_array, finite_or_null, quoted
from vitalrisk.operators.records import with_feature_names
from vitalrisk.spec import TableSpec

# The scaler document schema and note that the mobile app expects.
DOCUMENT_SCHEMA = (
    "mean array<double>, scale array<double>, feature_names array<string>, note string"
)
DOCUMENT_NOTE = "Apply: z = (x - mean[i]) / scale[i] for each feature i"


def _scaler_aggregates(col_name: str) -> list[Column]:
    """Build aggregates for `n`, `mean` and `scale` (population standard deviation, 1 if constant).

    Constant columns are detected by min = max, because merging the partial variances of equal
    values may not give exactly 0.
    """
    x = f"double({quoted(col_name)})"
    scale = f"if(min({x}) = max({x}), 1D, stddev_pop({x})) AS scale"
    return [
        F.expr(agg_sql) for agg_sql in ("count(*) AS n", f"avg({x}) AS mean", scale)
    ]


def scaler_stats(train: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute `n`, `mean` and `scale` per `feature` over a batch or stream of valid rows."""
    stats = [
        F.struct(F.lit(name).alias("feature"), *_scaler_aggregates(name))
        for name in spec.features
    ]
    return train.agg(F.array(*stats).alias("stats")).select(F.inline("stats"))


@dataclass(frozen=True)
class Scaler:
    """Means and scales in feature order. The values are None if there were no training rows."""

    feature_names: tuple[str, ...]
    mean: tuple[float | None, ...]
    scale: tuple[float | None, ...]

    @classmethod
    def fit(cls, train: DataFrame, spec: TableSpec) -> Scaler:
        """Fit on valid rows. Grouping by position keeps codegen small for any feature count."""
        feature_array = spec.packed_in or to_double_array(spec.features)
        values = train.select(F.posexplode(feature_array).alias("position", "value"))
        stats = values.groupBy("position").agg(*_scaler_aggregates("value"))
        return cls.from_stats(with_feature_names(stats, spec.features), spec)

    @classmethod
    def from_stats(cls, stats: DataFrame, spec: TableSpec) -> Scaler:
        stats_by_feature = {
            row.feature: (row.mean, row.scale) for row in stats.collect()
        }
        mean, scale = zip(
            *(stats_by_feature.get(name, (None, None)) for name in spec.features)
        )
        return cls(spec.export_names or spec.features, mean, scale)

    @classmethod
    def from_document(cls, document: object) -> Scaler:
        """Parse a scaler document, raising ValueError if it is not valid for scoring."""
        fields = document if isinstance(document, Mapping) else {}
        names, mean, scale = (
            fields.get(name) for name in ("feature_names", "mean", "scale")
        )
        if not all(isinstance(field, list) for field in (names, mean, scale)):
            raise ValueError("a scaler needs the lists mean, scale and feature_names")
        if not len(names) == len(mean) == len(scale):
            raise ValueError(
                "the scaler's mean, scale and feature_names differ in length"
            )
        if not all(
            isinstance(x, (int, float)) and math.isfinite(x) for x in mean + scale
        ):
            raise ValueError(
                "the scaler holds a mean or scale that is not a finite number"
            )
        if any(x <= 0 for x in scale):
            raise ValueError("the scaler holds a scale that is not positive")
        return cls(tuple(names), tuple(map(float, mean)), tuple(map(float, scale)))

    def document(self) -> dict[str, object]:
        return {
            "mean": list(self.mean),
            "scale": list(self.scale),
            "feature_names": list(self.feature_names),
            "note": DOCUMENT_NOTE,
        }

    def standardized(self, x: np.ndarray) -> np.ndarray:
        """Apply (value - mean) / scale to a matrix with one column per record."""
        return (x - np.array(self.mean)[:, None]) / np.array(self.scale)[:, None]

    def scaled(self, features: Sequence[str]) -> list[Column]:
        """Build a (value - mean) / scale expression per feature. Non-finite values become null."""
        return [
            (finite_or_null(name).cast("double") - mean) / scale
            for name, mean, scale in zip(features, self.mean, self.scale, strict=True)
        ]

    def transform(
        self, df: DataFrame, features: Sequence[str], prefix: str = ""
    ) -> DataFrame:
        """Replace the features with their scaled values, or add new columns if `prefix` is set."""
        output_cols = [prefix + name for name in features]
        return df.withColumns(dict(zip(output_cols, self.scaled(features))))
