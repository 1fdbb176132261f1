"""Train/validation/test splits and cross-validation folds for labelled data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrisk.functions.draws import lot, uniform
from vitalrisk.functions.values import constant, is_valid_class, quoted
from vitalrisk.operators import classes
from vitalrisk.runtime import create_local_df
from vitalrisk.spec import SEED, TableSpec

SPLITS = TRAIN, VAL, TEST = ("train", "val", "test")
# The test fraction applies to all rows; the validation fraction applies to the remaining rows.
TEST_SHARE, VAL_SHARE = 0.2, 0.125
# Approximate maximum number of histogram bins per split boundary search.
SEARCH_CELLS = 16_384


def split_sizes(
    class_sizes: Mapping[int, int], test: float = TEST_SHARE, val: float = VAL_SHARE
) -> dict[int, tuple[int, int, int]]:
    """Compute the exact training, validation and test row counts for each class."""
    train_val = _sizes_after_holdout(class_sizes, test)
    train = _sizes_after_holdout(train_val, val)
    return {
        c: (train[c], train_val[c] - train[c], n - train_val[c])
        for c, n in class_sizes.items()
    }


def _sizes_after_holdout(
    class_sizes: Mapping[int, int], share: float
) -> dict[int, int]:
    """Return each class's row count after holding out `share` of all rows, rounded up.

    Retained rows are allocated by the largest remainder method, with ties going to the lower label.
    """
    if not 0 <= share < 1:
        raise ValueError(f"a held-out share must lie in [0, 1), got {share}")
    total = sum(class_sizes.values())
    n_retained = total - math.ceil(Fraction(share).limit_denominator() * total)
    quotas = {c: divmod(n_retained * n, max(total, 1)) for c, n in class_sizes.items()}
    n_unallocated = n_retained - sum(quotient for quotient, _ in quotas.values())
    rounded_up_classes = sorted(quotas, key=lambda c: (-quotas[c][1], c))[
        :n_unallocated
    ]
    return {
        c: quotient + (c in rounded_up_classes) for c, (quotient, _) in quotas.items()
    }


def training_sizes(sizes: Mapping[int, Sequence[int]]) -> dict[int, int]:
    """Extract the non-zero training row counts per class from the result of `split_sizes`."""
    return {c: train for c, (train, *_) in sizes.items() if train}


def with_stratified_split(
    df: DataFrame,
    spec: TableSpec,
    test: float = TEST_SHARE,
    val: float = VAL_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Keep rows with a valid label and add a random `split` that matches `split_sizes` exactly."""
    return with_split_from_sizes(
        df, spec, split_sizes(classes.class_sizes(df, spec), test, val), seed
    )


def with_split_from_sizes(
    df: DataFrame, spec: TableSpec, sizes: Mapping[int, Sequence[int]], seed: int = SEED
) -> DataFrame:
    """Like `with_stratified_split`, but use precomputed `split_sizes`."""
    labelled = df.where(is_valid_class(spec.label, spec.n_classes))
    hashed = labelled.withColumn("_lot", lot(spec.key, seed, "split"))
    split_idx = _build_split_expr(hashed, spec.label, sizes)
    return hashed.withColumn(
        "split", F.get(constant(SPLITS, "array<string>"), split_idx)
    ).drop("_lot")


def with_folds(
    df: DataFrame, spec: TableSpec, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Keep rows with a valid label and add a random stratified `fold`.

    Within each class, fold sizes differ by at most one row.
    """
    if n_folds < 2:
        raise ValueError(f"there must be at least two folds, got {n_folds}")
    class_sizes = classes.class_sizes(df, spec)
    fold_sizes = {
        c: [(n + i) // n_folds for i in range(n_folds)] for c, n in class_sizes.items()
    }
    labelled = df.where(is_valid_class(spec.label, spec.n_classes))
    hashed = labelled.withColumn("_lot", lot(spec.key, seed, "fold"))
    return hashed.withColumn(
        "fold", _build_split_expr(hashed, spec.label, fold_sizes)
    ).drop("_lot")


def with_hash_split(
    df: DataFrame,
    key: str,
    test: float = TEST_SHARE,
    val: float = VAL_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` based only on the key hash. Sizes are approximate; assignments are stable."""
    random_value = uniform(key, seed, "stable split")
    split = (
        F.when(random_value < test, TEST)
        .when(random_value < test + (1 - test) * val, VAL)
        .otherwise(TRAIN)
    )
    return df.withColumn("split", split)


class _RankSearch(NamedTuple):
    """Search state for a class's hash at `rank`, expected among about `rows` in [`low`, `high`]."""

    label: int
    rank: int
    low: int
    high: int
    rows: int

    @classmethod
    def first(cls, label: int, rank: int, n: int) -> _RankSearch:
        """Create the initial search interval.

        Hashes are uniform, so the one at `rank` is almost certainly within six standard deviations
        of its expected value.
        """
        margin = 3 * math.isqrt(n) + 16
        rank_bounds = (min(max(rank + sign * margin, 0), n) for sign in (-1, 1))
        return cls(
            label,
            rank,
            *((2**64 - 1) * bound // n - 2**63 for bound in rank_bounds),
            2 * margin,
        )

    def cell_bits(self) -> int:
        """Return the number of low-order bits that may differ between hashes in the same bin."""
        use_exact_bins = self.rows <= SEARCH_CELLS
        return (
            0
            if use_exact_bins
            else ((self.high - self.low) // SEARCH_CELLS).bit_length()
        )


def _narrow_searches(
    hashes: DataFrame, searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """In one scan, narrow each search to a single bin, possibly the underflow or overflow bin."""
    search_bounds = create_local_df(
        hashes.sparkSession,
        [(i, s.label, s.low, s.high, s.cell_bits()) for i, s in enumerate(searches)],
        "search int, class int, low bigint, high bigint, bits int",
    )
    bin_sql = "if(_lot BETWEEN low AND high, shiftright(_lot, bits), NULL) AS cell"
    histogram = (
        hashes.join(F.broadcast(search_bounds), "class")
        .groupBy("search", F.expr("_lot > high AS above"), F.expr(bin_sql))
        .agg(
            F.min("_lot").alias("low"),
            F.max("_lot").alias("high"),
            F.count("*").alias("rows"),
        )
        .toArrow()
        .sort_by("low")
    )
    narrowed = []
    for i, search in enumerate(searches):
        search_bins = histogram.filter(pc.equal(histogram["search"], i))
        cumulative_counts = np.cumsum(search_bins["rows"].to_numpy())
        if cumulative_counts[-1:].sum() < search.rank:
            raise RuntimeError("the table lost rows while it was being split")
        bin_idx = np.searchsorted(cumulative_counts, search.rank)
        low, high, n_rows = (
            search_bins[name][bin_idx].as_py() for name in ("low", "high", "rows")
        )
        low = high if cumulative_counts[bin_idx] == search.rank else low
        narrowed.append(search._replace(low=low, high=high, rows=n_rows))
    return narrowed


def _build_split_expr(
    hashed: DataFrame, label: str, sizes: Mapping[int, Sequence[int]]
) -> Column:
    """Build an expression assigning each class's rows, in `_lot` order, to splits of exact sizes.

    Only the maximum hash of each split has to be found, using a bounded-size histogram around it.
    One scan is enough for a class of seven million rows, and two for a class of 10^15. Input rows
    are never shuffled or sorted.
    """
    hashes = hashed.select(F.col(label).cast("int").alias("class"), "_lot")
    boundary_ranks = {
        (c, split_idx): rank
        for c, counts in sorted(sizes.items())
        for split_idx, rank in enumerate(accumulate(counts[:-1]))
        if rank > 0
    }
    searches, boundary_hashes = [
        _RankSearch.first(c, rank, sum(sizes[c]))
        for (c, _), rank in boundary_ranks.items()
    ], {}
    while searches:
        searches = _narrow_searches(hashes, searches)
        boundary_hashes |= {
            (search.label, search.rank): search.high for search in searches
        }
        searches = [search for search in searches if search.low < search.high]

    last_split_idx = max(map(len, sizes.values()), default=1) - 1
    cases = [
        f"WHEN {quoted(label)} = {c} AND _lot <= {boundary_hashes[c, rank]}L THEN {split_idx}"
        for (c, split_idx), rank in boundary_ranks.items()
    ]
    return (
        F.expr(f"CASE {' '.join(cases)} ELSE {last_split_idx} END")
        if cases
        else F.lit(last_split_idx)
    )


def split_counts(
    df: DataFrame, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Return `n` and `pct` in five rows per group: each split, `other` values and the `total`."""
    conditions = {name: f"split = '{name}'" for name in SPLITS} | {"total": "true"}
    counts = [
        f"coalesce(sum(if({c}, {weight}, 0L)), 0L) AS {name}"
        for name, c in conditions.items()
    ]
    wide = df.groupBy(*by).agg(*map(F.expr, counts))
    wide = wide.withColumns(
        {"other": F.expr("total - train - val - test"), "_all": F.col("total")}
    )
    long = wide.unpivot([*by, "_all"], [*SPLITS, "other", "total"], "split", "n")
    return long.withColumn("pct", F.expr("try_divide(100D * n, _all)")).drop("_all")
