"""Prediction confidence and probability calibration metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrisk.functions.probabilities import confidence, argmax_class
from vitalrisk.operators.density import kernel_density, spread
from vitalrisk.operators.distributions import (
    BOX_PLOT_COLUMNS,
    sketched_summary,
    summarize,
    to_values_table,
)
from vitalrisk.operators.predictions import class_scores, get_valid_outcomes
from vitalrisk.runtime import create_local_df

CONFIDENCE_BINS, CALIBRATION_BINS = 30, 10
BY_TRUE_CLASS = ("class_id", "label")


def confidence_range_aggs() -> list[Column]:
    """Return min and max confidence aggregates for correct and incorrect labelled predictions."""
    is_correct = argmax_class() == F.col("label")
    return [
        agg_fn(F.when(condition, confidence())).alias(f"{agg_fn.__name__}_{group}")
        for group, condition in (("right", is_correct), ("wrong", ~is_correct))
        for agg_fn in (F.min, F.max)
    ]


@dataclass(frozen=True)
class ConfidenceBins:
    """Equal-width confidence bins, with separate ranges for correct and incorrect predictions."""

    spans: Mapping[bool, tuple[float, float]]
    bins: int

    @classmethod
    def between(
        cls, bounds: Mapping[str, float], n_bins: int = CONFIDENCE_BINS
    ) -> ConfidenceBins:
        """Build bins from `confidence_range_aggs`, padding a zero-width range by 0.5 each side."""
        spans = {}
        for is_correct, group in ((True, "right"), (False, "wrong")):
            lo = bounds[f"min_{group}"]
            hi = bounds[f"max_{group}"]
            if lo is not None:
                spans[is_correct] = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
        return cls(spans, n_bins)

    def place(self) -> Column:
        """Return the `bin` index of each prediction. The last bin includes its upper edge."""
        bin_index = F.lit(None)
        for is_correct, (lo, hi) in self.spans.items():
            group_bin = F.floor(self.bins * (F.col("confidence") - lo) / (hi - lo))
            bin_index = F.when(F.col("correct") == is_correct, group_bin).otherwise(
                bin_index
            )
        return F.least(bin_index, F.lit(self.bins - 1)).cast("int").alias("bin")

    def histograms(self, counts: DataFrame) -> DataFrame:
        """Return every bin with its edges and `n`, the sum of `rows` by `correct` and `bin`."""
        edges = [
            (
                is_correct,
                i,
                lo + (hi - lo) * i / self.bins,
                lo + (hi - lo) * (i + 1) / self.bins,
                0,
            )
            for is_correct, (lo, hi) in self.spans.items()
            for i in range(self.bins)
        ]
        schema = "correct boolean, bin int, lo double, hi double, rows bigint"
        combined = create_local_df(counts.sparkSession, edges, schema).unionByName(
            counts.select("correct", "bin", "rows"), allowMissingColumns=True
        )
        return combined.groupBy("correct", "bin").agg(
            F.max("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("rows").alias("n")
        )


def confidence_histograms(
    scored: DataFrame, n_classes: int, n_bins: int = CONFIDENCE_BINS
) -> DataFrame:
    """Compute confidence histograms for correct and incorrect predictions, including empty bins."""
    outcomes = get_valid_outcomes(scored, n_classes)
    binning = ConfidenceBins.between(
        outcomes.agg(*confidence_range_aggs()).first().asDict(), n_bins
    )
    return binning.histograms(
        outcomes.select("correct", binning.place(), F.lit(1).alias("rows"))
    )


def compute_calibration(
    scored: DataFrame, n_classes: int, n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the `mean_probability` and `observed_share` for each class and probability `bin`."""
    bin_expr = f"int(least(floor({n_bins} * score), {n_bins - 1})) AS bin"
    binned = class_scores(scored, n_classes).selectExpr(
        "class_id", bin_expr, "score", "is_positive"
    )
    cells = list(product(range(n_classes), range(n_bins)))
    grid = create_local_df(scored.sparkSession, cells, "class_id int, bin int")
    return (
        binned.unionByName(grid, allowMissingColumns=True)
        .groupBy("class_id", "bin")
        .agg(
            F.count("score").alias("n"),
            F.avg("score").alias("mean_probability"),
            F.avg("is_positive").alias("observed_share"),
        )
    )


def _probability_values(scored: DataFrame, n_classes: int) -> DataFrame:
    return to_values_table(class_scores(scored, n_classes), BY_TRUE_CLASS, "score")


def probability_boxes(scored: DataFrame, n_classes: int) -> DataFrame:
    """Compute exact box plot statistics of each class's probability, grouped by true class."""
    return summarize(_probability_values(scored, n_classes), BY_TRUE_CLASS).select(
        *BY_TRUE_CLASS, *BOX_PLOT_COLUMNS
    )


def probability_sketches(
    scored: DataFrame, n_classes: int, rank_error: float
) -> DataFrame:
    """Compute approximate quartiles of each class's probability by true class, in one pass."""
    grouped = _probability_values(scored, n_classes).groupBy(*BY_TRUE_CLASS)
    summaries = grouped.agg(
        sketched_summary(F.col("value"), rank_error).alias("summary")
    )
    return summaries.select(*BY_TRUE_CLASS, "summary.*")


def probability_densities(scored: DataFrame, n_classes: int) -> DataFrame:
    """Compute a binned KDE of each class's probability by true class, for violin plots."""
    values = _probability_values(scored, n_classes)
    return kernel_density(
        values, spread(values, BY_TRUE_CLASS), BY_TRUE_CLASS, pooled=True
    )
