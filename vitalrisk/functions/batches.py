"""Moving numbers between Arrow batches and NumPy inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# NumPy works in place on runs of at least this many numbers, and gathers shorter ones first.
MIN_RUN_LENGTH = 512


def stack_columns(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Numeric columns as a matrix of doubles with one column per record. Nulls become NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def stack_lists(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of `width` numbers as a matrix of doubles with one column per list."""
    return stack_columns([pc.list_flatten(lists)]).reshape(-1, width).T


def matrix_to_list_array(
    rows: np.ndarray, missing: np.ndarray | None = None
) -> pa.Array:
    """Each row of a matrix as a list, or as null where `missing` is true."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, rows.ravel(), mask=mask)


@contextmanager
def unbuffered() -> Iterator[None]:
    """Keep NumPy from copying sliced and broadcast arrays through its buffer in every operation."""
    with np.errstate():
        np.setbufsize(MIN_RUN_LENGTH)
        yield
