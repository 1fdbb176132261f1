"""The inverted multi-index of Babenko and Lempitsky (2012).

Each half of a vector is quantised with its own codebook, so K centroids per half give K * K cells.
A query visits cells in order of the summed distances of its halves to their centroids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ASSIGNMENT_BATCH_SIZE = 2048
_LLOYD_ITERATIONS = 10


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Fast, but slightly inexact."""
    squared_norms = np.square(vectors).sum(axis=1)[:, None] + np.square(others).sum(
        axis=1
    )
    return squared_norms - 2 * vectors @ others.T


def _assign_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(
        vectors, range(_ASSIGNMENT_BATCH_SIZE, len(vectors), _ASSIGNMENT_BATCH_SIZE)
    )
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _train_codebook(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run k-means, initialised from the first rows. `vectors` must be in random order."""
    centroids = vectors[:num_centroids].copy()
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _assign_centroids(vectors, centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        for dimension, values in enumerate(vectors.T):
            total = np.bincount(assignments, values, len(centroids))
            np.divide(total, counts, out=centroids[:, dimension], where=counts > 0)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """A pair of codebooks. Centroids i and j map to cell id `i * len(second) + j`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> MultiIndex:
        return cls(
            *(
                _train_codebook(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.array_split(vectors, 2, axis=1)
        return _assign_centroids(left, self.first) * len(
            self.second
        ) + _assign_centroids(right, self.second)

    def half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.array_split(query, 2)
        return np.square(self.first - left).sum(axis=1), np.square(
            self.second - right
        ).sum(axis=1)

    def cell_distances(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the summed distance from `query` to each of `cells`, as computed by `traverse`."""
        left, right = self.half_distances(query)
        return left[cells // len(right)] + right[cells % len(right)]

    def traverse(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield `(summed distance, cell)` pairs, nearest first.

        The heap holds at most one pair per centroid of the first codebook.
        """
        left, right = self.half_distances(query)
        rows = np.argsort(left, kind="stable")
        columns = np.argsort(right, kind="stable")
        left = left[rows].tolist()
        right = right[columns].tolist()
        row_offsets = (rows * len(columns)).tolist()
        columns = columns.tolist()
        frontier = [(left[0] + right[0], 0, 0)]
        while frontier:
            distance, i, j = heapq.heappop(frontier)
            yield distance, row_offsets[i] + columns[j]
            if j + 1 < len(right):
                heapq.heappush(frontier, (left[i] + right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(frontier, (left[i + 1] + right[0], i + 1, 0))

    def probe(
        self, query: np.ndarray, cell_sizes: list[int], num_entries: int
    ) -> tuple[np.ndarray, float]:
        """Return the nearest non-empty cells that cover `num_entries`, and the search radius.

        The radius is the distance to the last cell. Cells tied at that distance are included, so
        the radius alone identifies the probed cells.
        """
        probed_cells, radius = [], 0.0
        for distance, cell in self.traverse(query):
            if num_entries <= 0 and distance > radius:
                break
            if cell_sizes[cell]:
                probed_cells.append(cell)
                num_entries = num_entries - cell_sizes[cell]
                radius = distance
        return np.array(probed_cells, np.int32), radius

    def entries_before(
        self, query: np.ndarray, cell_sizes: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Count the entries a traversal scans before reaching each of `cells`."""
        distances = np.add.outer(*self.half_distances(query)).ravel()
        return np.array(
            [cell_sizes[distances < distances[cell]].sum() for cell in cells], np.int64
        )
