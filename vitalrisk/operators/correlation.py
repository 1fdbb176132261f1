"""Pearson correlations between features, returned as the lower triangle including the diagonal.

Each task reduces its rows to one matrix of centred cross-products. Spark merges these element-wise,
so the shuffle size depends on the number of features and tasks, not on the number of rows.

`r` is null if either feature is constant, including when there are fewer than two rows. Constant
features are detected from their min and max, because the merged variance may not be exactly 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalrisk.functions.batches import stack_columns, stack_lists
from vitalrisk.functions.values import name_at

_COLUMN_STATS = ("mean", "squares", "min", "max")
_PAIR_STATS = (
    "products",
    *(f"{name}_{side}" for side in "ab" for name in _COLUMN_STATS),
)
_SCHEMA = "pos_a int, pos_b int, n bigint, " + ", ".join(
    f"{name} double" for name in _PAIR_STATS
)


class _Moments:
    """Running pairwise moments. Entry [a, b] describes feature a over rows with both a and b."""

    def __init__(self, n_features: int):
        self.n, self.mean, self.squares, self.products = np.zeros(
            (4, n_features, n_features)
        )
        self.min = np.full((n_features, n_features), np.inf)
        self.max = np.full((n_features, n_features), -np.inf)

    def add_complete(self, x: np.ndarray) -> None:
        """Accumulate records whose features are all finite. Each column of `x` is one record."""
        if x.size:
            mean = x.mean(axis=1, keepdims=True)
            centred = x - mean
            products = centred @ centred.T
            self._merge(x.shape[1], mean, products.diagonal()[:, None], products)
            np.minimum(self.min, x.min(axis=1, keepdims=True), out=self.min)
            np.maximum(self.max, x.max(axis=1, keepdims=True), out=self.max)

    def add_gappy(self, x: np.ndarray) -> None:
        """Accumulate records that may have missing or non-finite features.

        Multiplying by the mask sums over pairwise-complete rows. Values are centred on the median,
        which is robust to outliers in rows where the other feature is missing.
        """
        if not x.size:
            return
        is_finite = np.isfinite(x)
        low = np.where(is_finite, x, np.inf)
        high = np.where(is_finite, x, -np.inf)
        median_idx = is_finite.sum(axis=1, keepdims=True) // 2
        median = np.nan_to_num(
            np.take_along_axis(np.sort(low), median_idx, axis=1), posinf=0.0
        )
        mask = is_finite.astype(float)
        centred = np.where(is_finite, x, median) - median
        count, sums = mask @ mask.T, centred @ mask.T
        offset = sums / np.maximum(count, 1)
        squares = np.square(centred) @ mask.T - sums * offset
        self._merge(
            count, median + offset, squares, centred @ centred.T - sums * offset.T
        )
        for b, has_b in enumerate(is_finite):
            self.min[:, b] = np.minimum(
                self.min[:, b], low[:, has_b].min(axis=1, initial=np.inf)
            )
            self.max[:, b] = np.maximum(
                self.max[:, b], high[:, has_b].max(axis=1, initial=-np.inf)
            )

    def _merge(
        self,
        count: np.ndarray | int,
        mean: np.ndarray,
        squares: np.ndarray,
        products: np.ndarray,
    ) -> None:
        delta = mean - self.mean
        batch_weight = count / np.maximum(self.n + count, 1)
        weighted_delta = self.n * batch_weight * delta
        self.products += products + weighted_delta * delta.T
        self.squares += squares + weighted_delta * delta
        self.mean += batch_weight * delta
        self.n += count

    def triangle(self) -> pa.RecordBatch:
        a, b = (index.astype(np.int32) for index in np.tril_indices(len(self.n)))
        stats = [
            getattr(self, name)[cell]
            for cell in ((a, b), (b, a))
            for name in _COLUMN_STATS
        ]
        columns = [a, b, self.n[a, b].astype(np.int64), self.products[a, b], *stats]
        return pa.record_batch(columns, ["pos_a", "pos_b", "n", *_PAIR_STATS])


def column_correlations(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return `col_a`, `col_b`, `n` and `r` per column pair, using rows where both are finite."""

    def add_batch(moments: _Moments, batch: pa.RecordBatch) -> None:
        x = stack_columns(batch.columns)
        is_complete = np.isfinite(x).all(axis=0)
        moments.add_complete(x.compress(is_complete, axis=1))
        moments.add_gappy(x.compress(~is_complete, axis=1))

    names = list(columns)
    numeric_df = df.select(
        *[c.cast("double").alias(f"c{i}") for i, c in enumerate(columns.values())]
    )
    return _compute_correlations(numeric_df, len(names), add_batch).select(
        name_at(names, "pos_a").alias("col_a"),
        name_at(names, "pos_b").alias("col_b"),
        "n",
        "r",
    )


def vector_correlations(df: DataFrame, vector_col: str, n_features: int) -> DataFrame:
    """Return `pos_a`, `pos_b`, `n` and `r`, using vectors of exactly `n_features` finite values."""

    def add_batch(moments: _Moments, batch: pa.RecordBatch) -> None:
        x = stack_lists(batch.column(0), n_features)
        moments.add_complete(x[:, np.isfinite(x).all(axis=0)])

    return _compute_correlations(
        df.where(F.size(vector_col) == n_features).select(vector_col),
        n_features,
        add_batch,
    )


def _compute_correlations(
    df: DataFrame,
    n_features: int,
    add_batch: Callable[[_Moments, pa.RecordBatch], None],
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = _Moments(n_features)
        for batch in batches:
            add_batch(moments, batch)
        yield moments.triangle()

    empty_moments = df.sparkSession.createDataFrame(
        pa.table(_Moments(n_features).triangle()), _SCHEMA
    )
    pair_window = Window.partitionBy("pos_a", "pos_b")
    centred = empty_moments.union(df.mapInArrow(reduce_partition, _SCHEMA)).withColumns(
        {
            mean_col: F.col(mean_col)
            - F.try_divide(
                F.expr(f"sum(n * {mean_col})").over(pair_window),
                F.sum("n").over(pair_window),
            )
            for mean_col in ("mean_a", "mean_b")
        }
    )
    squares = " * ".join(f"sum(squares_{s} + n * mean_{s} * mean_{s})" for s in "ab")
    r = f"try_divide(sum(products + n * mean_a * mean_b), sqrt({squares}))"
    return centred.groupBy("pos_a", "pos_b").agg(
        F.sum("n").alias("n"),
        F.expr(
            f"if(min(min_a) < max(max_a) AND min(min_b) < max(max_b), {r}, NULL) AS r"
        ),
    )
