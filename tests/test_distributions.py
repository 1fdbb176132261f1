import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, assert_same_rows, setting, read_stored_rows
from vitalrisk.operators.correlation import column_correlations
from vitalrisk.operators.density import kernel_density, spread
from vitalrisk.operators.distributions import (
    BOX_PLOT_COLUMNS,
    SUMMARY_COLUMNS,
    REFINEMENT_BINS,
    quartiles,
    summarize,
    aggregate_value_counts,
    to_values_table,
)
from vitalrisk.operators.scaling import scaler_stats
from vitalrisk.plans import holdout, profiles
from vitalrisk.runtime import create_local_df
from vitalrisk.spec import TableSpec

RNG = np.random.default_rng(3)
GROUPS = {
    "continuous": RNG.lognormal(size=9000),
    "mostly tied": np.where(RNG.random(9000) < 0.6, 2.5, RNG.normal(size=9000)),
    "narrow": 1e9 + RNG.random(3001),
    "two piles": np.repeat([0.0, 1.0], 1000),
    "far outlier": np.append(RNG.random(5000), 1e4),
    "constant": np.full(700, 0.1),
    "single": np.array([4.0]),
    None: np.array([1.0, 2.0]),
}


def make_values_df(spark, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return to_values_table(
        create_local_df(spark, rows, "g string, value double").repartition(5), ["g"]
    )


def exact_density(values):
    h = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(-2 * h, np.ptp(values) + 2 * h, 100)
    kernels = np.exp(-0.5 * ((x[:, None] - (values - values.min())) / h) ** 2)
    return x + values.min(), kernels.mean(axis=1) / (h * math.sqrt(2 * math.pi))


def assert_quartiles_within_error(row, values, rank_error):
    values = np.array(values)
    assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
    assert row.q1 <= row.median <= row.q3
    for p, actual in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
        assert actual in values
        assert (values < actual).mean() <= p + rank_error and (
            values <= actual
        ).mean() >= p - rank_error


def test_summary_and_box_plot_stats_for_small_groups(spark):
    values_df = make_values_df(
        spark, {"a": [1, 2, 3, 4, NAN, INF], "b": [1, 2, 3, 4, 100]}
    )
    summary_df = summarize(values_df, ["g"])
    assert_same_rows(
        summary_df.where("g = 'a'").select(*SUMMARY_COLUMNS),
        [(4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0)],
    )
    assert_same_rows(
        summary_df.where("g = 'b'").select(*BOX_PLOT_COLUMNS),
        [(5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)],
    )


@pytest.mark.parametrize("finer_bins", [20, REFINEMENT_BINS])
@pytest.mark.parametrize("tallied", [False, True])
def test_quartiles_are_exact_regardless_of_scan_count(spark, finer_bins, tallied):
    groups = GROUPS | {f"small {n}": RNG.random(n) for n in range(1, 40)}
    groups["around zero"] = np.array(
        [-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-323, 1e300]
    )
    values_df = (
        aggregate_value_counts(make_values_df(spark, groups), ["g"])
        if tallied
        else make_values_df(spark, groups)
    )
    expected = [
        (g, len(v), *np.quantile(v, [0.25, 0.5, 0.75]).tolist())
        for g, v in groups.items()
    ]
    assert_same_rows(quartiles(values_df, ["g"], finer_bins), expected, tolerance=1e-14)


def test_quartiles_are_independent_of_other_groups(spark):
    values_df = make_values_df(
        spark, {f"own {n}": RNG.random(n) for n in range(1, 200)}
    )
    other_df = spark.range(150_000).selectExpr(
        "string(id % 12000) AS g", "1e6 + sqrt(id) AS value"
    )
    combined_rows = quartiles(
        values_df.union(to_values_table(other_df, ["g"])), ["g"]
    ).collect()
    assert len(combined_rows) == 12_199 and set(
        quartiles(values_df, ["g"]).collect()
    ) <= set(combined_rows)
    last_group = next(row for row in combined_rows if row.g == "11999")
    assert last_group.median == pytest.approx(
        np.median(1e6 + np.sqrt(range(11_999, 150_000, 12_000)))
    )


def test_variance_is_numerically_stable_with_large_offset(spark):
    summary_df = (
        summarize(make_values_df(spark, GROUPS), ["g"])
        .where("n > 1")
        .select("g", "mean", "std")
    )
    expected = [
        (g, float(v.mean()), float(v.std(ddof=1)))
        for g, v in GROUPS.items()
        if len(v) > 1
    ]
    assert_same_rows(summary_df, expected)


@pytest.mark.parametrize(("pooled", "share_of_peak"), [(False, 1e-5), (True, 0.002)])
def test_kernel_density_matches_exact_kde(spark, pooled, share_of_peak):
    values_df = make_values_df(spark, GROUPS)
    curves = defaultdict(list)
    for row in (
        kernel_density(values_df, spread(values_df, ["g"]), ["g"], pooled)
        .sort("i")
        .collect()
    ):
        curves[row.g].append((row.x, row.density))
    assert curves.keys() == GROUPS.keys() - {"constant", "single"}
    for group, curve in curves.items():
        x, density = exact_density(GROUPS[group])
        actual_x, actual_density = np.array(curve).T
        np.testing.assert_allclose(actual_x, x, rtol=1e-9)
        np.testing.assert_allclose(
            actual_density, density, atol=share_of_peak * density.max()
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_clinic_profile_is_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for checkup in read_stored_rows(data_dir, "checkups"):
        for name in profiles.VITALS:
            if checkup[name] is not None and math.isfinite(checkup[name]):
                groups[checkup["clinic_id"], name].append(checkup[name])
    for row in profiles.clinic_profile_approx(spark, data_dir).collect():
        values = groups.pop((row.clinic_id, row.feature))
        assert_quartiles_within_error(row, values, 0.005)
        assert row.mean == pytest.approx(np.mean(values))
    assert not groups


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_probability_profiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    grouped = (
        holdout.stack_probabilities(spark, data_dir)
        .toPandas()
        .groupby(["class_id", "label"])
    )
    groups = {key: rows.probability.to_numpy() for key, rows in grouped}
    profile_rows = holdout.probability_profile_approx(spark, data_dir).collect()
    assert len(profile_rows) == len(groups)
    for row in profile_rows:
        assert_quartiles_within_error(row, groups[row.class_id, row.label], 0.001)
    curves = (
        holdout.probability_density_approx(spark, data_dir).toPandas().sort_values("i")
    )
    assert len(curves) == 100 * len(groups)
    for key, curve in curves.groupby(["class_id", "label"]):
        x, density = exact_density(groups[key])
        np.testing.assert_allclose(curve.x, x, atol=1e-12)
        np.testing.assert_allclose(curve.density, density, atol=0.002 * density.max())


def test_correlations_merge_across_batches_with_missing_values(spark):
    base = RNG.normal(size=4000)
    pdf = pd.DataFrame(
        {
            "offset": 1e6 + base,
            "noisy": np.where(
                RNG.random(4000) < 0.3, NAN, base + RNG.normal(size=4000)
            ),
            "rare": np.where(base > 2, base, NAN),
            "flat where rare": np.where(base > 2, 0.1, base),
        }
    )
    df = spark.createDataFrame(pdf).repartition(7)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        rows = column_correlations(df, {name: F.col(name) for name in pdf}).collect()
    assert len(rows) == 10
    for row in rows:
        a, b = pdf[[row.col_a, row.col_b]].dropna().to_numpy().T
        assert row.n == len(a)
        assert row.r == (pytest.approx(np.corrcoef(a, b)[0, 1]) if np.ptp(a) else None)


def test_constant_feature_has_unit_scale_across_partitions(spark):
    df = spark.range(1, 5, 1, 3).withColumn("flat", F.lit(0.1))
    expected = [("id", 4, 2.5, math.sqrt(1.25)), ("flat", 4, 0.1, 1.0)]
    assert_same_rows(
        scaler_stats(df, TableSpec("id", ("id", "flat"), "label", ())), expected
    )
