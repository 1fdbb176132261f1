"""Gaussian kernel density estimation (KDE) of grouped values, for violin plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrisk.operators.groups import with_group_stats

GRID_POINTS = 100
# The grid extends this many bandwidths beyond the min and max.
GRID_MARGIN = 2
# Beyond this many bandwidths the kernel is exactly 0 in double precision.
KERNEL_CUTOFF = 39
MIN_DENSITY = 1e-12
# Binning at this resolution changes a density by less than 0.2% of the group's peak.
BINS_PER_BANDWIDTH = 64


def spread(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n`, `std`, `min` and `max` of `value` per group, given one row per observation."""
    return df.groupBy(*by).agg(
        F.count("value").alias("n"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def kernel_density(
    values: DataFrame,
    group_stats: DataFrame,
    by: Sequence[str],
    pooled: bool = False,
    n_points: int = GRID_POINTS,
) -> DataFrame:
    """Estimate `density` at each grid point (`i`, `x`) for groups with two or more distinct values.

    `values` is a values table and `group_stats` is the `spread` of its groups. The bandwidth uses
    Scott's rule, std * n^(-1/5). Each value contributes only to grid points within the kernel
    cutoff, so larger groups need fewer points per value. `pooled` first replaces nearby values with
    their bin mean, so that a high-cardinality column costs little more than a count.
    """
    grids = group_stats.where("min < max AND std > 0").withColumn(
        "h", F.expr("std * pow(n, -0.2D)")
    )
    grids = grids.select(
        *by,
        "n",
        "h",
        F.expr(f"min - {GRID_MARGIN} * h AS start"),
        F.expr(f"(max - min + {2 * GRID_MARGIN} * h) / {n_points - 1} AS step"),
        F.col("min").alias("lowest"),
    )
    grid_aggs = [F.max(name).alias(name) for name in ("n", "h", "start", "step")]
    with_grid = with_group_stats(values, grids, by).withColumn(
        "leads", F.expr("value = lowest")
    )
    bin_expr = (
        f"floor((value - start) / h * {BINS_PER_BANDWIDTH})" if pooled else "value"
    )
    centre_expr = (
        "sum(weight * (value - start)) / sum(weight)"
        if pooled
        else "max(value - start)"
    )
    centres = with_grid.groupBy(*by, F.expr(f"{bin_expr} AS pool")).agg(
        F.expr(f"{centre_expr} AS centre"),
        F.sum("weight").alias("weight"),
        F.max("leads").alias("leads"),
        *grid_aggs,
    )
    # Explode the minimum value over the whole grid, so points far from all values still get a row.
    radius = f"if(leads, {n_points} * step, {KERNEL_CUTOFF} * h)"
    first_idx = f"int(greatest(floor((centre - {radius}) / step), 0))"
    last_idx = f"int(least(ceil((centre + {radius}) / step), {n_points - 1}))"
    densities = (
        centres.selectExpr("*", f"explode(sequence({first_idx}, {last_idx})) AS i")
        .groupBy(*by, "i")
        .agg(
            F.expr(
                "sum(weight * exp(-0.5D * pow((i * step - centre) / h, 2))) AS mass"
            ),
            *grid_aggs,
        )
        .withColumn("density", F.expr("mass / (n * h * sqrt(2 * pi()))"))
    )
    return densities.select(
        *by,
        "i",
        F.expr("start + i * step AS x"),
        F.expr(f"if(density < {MIN_DENSITY}D, 0D, density) AS density"),
    )
