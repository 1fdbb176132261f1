"""Quartiles, moments and box plot statistics of grouped values.

A values table has grouping columns, a finite `value` and a `weight` holding that value's frequency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalrisk.functions.values import all_finite
from vitalrisk.operators.groups import with_group_stats
from vitalrisk.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = ("n", "mean", "std", "min", "q1", "median", "q3", "max")
BOX_PLOT_COLUMNS = ("n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")

# IQR multiplier for the Tukey fences. Values within the tolerance of a fence are not outliers.
FENCE_REACH, FENCE_TOLERANCE = 1.5, 1e-9
# Initial bins per power of two, enough to separate values with three significant digits.
BINS_PER_OCTAVE = 1024
# Maximum number of sub-bins a bin is split into on each refinement pass.
REFINEMENT_BINS = 16_384


def to_values_table(
    df: DataFrame, by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Build a values table with one row per finite value in `value_col`."""
    as_double = F.col(value_col).cast("double").alias("value")
    return df.where(all_finite(value_col)).select(
        *by, as_double, F.expr("1L AS weight")
    )


def aggregate_value_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the weights of equal values per group, reducing low-cardinality data to a small table."""
    return values.groupBy(*by, "value").agg(F.sum("weight").alias("weight"))


def _quartile_bins(binned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's `n` and the `bins` (at most six) with a value adjacent to a quartile.

    Input rows have a `bin` and `before`, the cumulative weight preceding its parent bin. `n` is
    null when the rows cover their entire group.
    """
    bin_stats = binned.groupBy(*by, "n", "before", "bin").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("weight"),
        F.count("*").alias("rows"),
    )
    window = Window.partitionBy(*by, "before").orderBy("low")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = bin_stats.repartition(*by).withColumns(
        {
            "through": F.col("before") + F.sum("weight").over(running_window),
            "n": F.coalesce("n", F.sum("weight").over(full_window)),
        }
    )
    contains_quartile = " OR ".join(
        f"{round_fn}({p}D * (n - 1)) BETWEEN through - weight AND through - 1"
        for p in QUARTILES.values()
        for round_fn in ("floor", "ceil")
    )
    bins = F.collect_list(F.struct("low", "high", "through", "weight", "rows")).alias(
        "bins"
    )
    return cumulative.where(contains_quartile).groupBy(*by, "n").agg(bins)


def quartiles(
    values: DataFrame, by: Sequence[str], refinement_bins: int = REFINEMENT_BINS
) -> DataFrame:
    """Compute `n` and the exact quartiles of each group, interpolated linearly at p * (n - 1).

    Values are counted in bins, and the few bins containing a quartile are subdivided on each pass
    until each has one distinct value. Only counts are shuffled, with a bounded number per group.
    """
    # The smallest positive double is 2^-1074, so the offset separates positive and negative bins.
    log_bin = f"signum(value) * floor((log2(abs(value)) + 1075) * {BINS_PER_OCTAVE})"
    binned = values.selectExpr(
        "*", "bigint(NULL) AS n", "0L AS before", f"{log_bin} AS bin"
    )
    needs_refinement = "exists(bins, b -> b.low < b.high)"
    candidates = materialize(_quartile_bins(binned, by))
    while not candidates.where(needs_refinement).isEmpty():
        unresolved_bins = "filter(bins, b -> b.low < b.high) AS bins"
        with_bins = with_group_stats(
            values, candidates.selectExpr(*by, "n", unresolved_bins), by
        )
        sub_bin = f"floor((value - b.low) / (b.high - b.low) * {refinement_bins})"
        binned = (
            with_bins.withColumn("b", F.explode("bins"))
            .where("value BETWEEN b.low AND b.high")
            .withColumn("before", F.expr("b.through - b.weight"))
            .withColumn(
                "bin", F.expr(f"if(b.rows > {refinement_bins}, {sub_bin}, value)")
            )
        )
        resolved = candidates.selectExpr(
            *by, "n", "filter(bins, b -> b.low = b.high) AS bins"
        )
        grouped = resolved.union(_quartile_bins(binned, by)).groupBy(*by, "n")
        candidates = materialize(
            grouped.agg(F.flatten(F.collect_list("bins")).alias("bins"))
        )

    def interpolate(p: float) -> Column:
        rank = f"({p}D * (n - 1))"
        lower, upper = (
            f"array_min(filter(bins, b -> b.through > {round_fn}({rank})).low)"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))")

    return candidates.select(
        *by, "n", *[interpolate(p).alias(name) for name, p in QUARTILES.items()]
    )


def summarize(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact `SUMMARY_COLUMNS` and `BOX_PLOT_COLUMNS` statistics of each group.

    `std` is the sample standard deviation (n - 1). A whisker is the most extreme value inside its
    fence, and never ends inside the box. Moments are centred on the median, which is within one
    standard deviation of the mean, so the variance avoids catastrophic cancellation.
    """
    margin = f"{FENCE_REACH}D * (q3 - q1)"
    fences = (
        f"q1 - {margin} - {FENCE_TOLERANCE}D AND q3 + {margin} + {FENCE_TOLERANCE}D"
    )
    with_quartiles = with_group_stats(values, quartiles(values, by), by).selectExpr(
        "*",
        f"if(value BETWEEN {fences}, value, NULL) AS inside",
        "value - median AS away",
    )
    stats = with_quartiles.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in ("n", *QUARTILES)],
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.expr("sum(weight * away) AS first_moment"),
        F.expr("sum(weight * away * away) AS second_moment"),
        F.expr("min(least(inside, q1)) AS whisker_lo"),
        F.expr("max(greatest(inside, q3)) AS whisker_hi"),
        F.expr("sum(if(inside IS NULL, weight, 0)) AS n_outliers"),
    )
    return stats.selectExpr(
        "* EXCEPT (first_moment, second_moment)",
        "median + first_moment / n AS mean",
        "sqrt(try_divide(second_moment - first_moment * first_moment / n, n - 1)) AS std",
    )


def sketched_summary(value: Column, rank_error: float) -> Column:
    """Return an aggregate struct of exact `n`, `mean`, `min` and `max`, and approximate quartiles.

    Runs in one pass with bounded memory. Each quartile is an observed value whose rank is off by at
    most `rank_error` times the group size. Half of that budget is reserved for rounding ranks.
    """
    quantiles = F.percentile_approx(
        value, list(QUARTILES.values()), round(2 / rank_error)
    )
    return F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.min(value).alias("min"),
        *[F.get(quantiles, i).alias(name) for i, name in enumerate(QUARTILES)],
        F.max(value).alias("max"),
    )
