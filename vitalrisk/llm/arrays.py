"""Helpers for ragged arrays: variable-length lists stored as flat values plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an Arrow string array with no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of an Arrow string array with no nulls."""
    joined = str(unpack_string_array(strings)[0], "utf-8")
    characters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return characters, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def split_words(
    texts: pa.Array, punctuation: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets.

    Also split where an ASCII letter is followed by one of the ASCII characters in `punctuation`.
    """
    data, offsets = unpack_string_array(texts)
    non_space = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.concatenate([[True], ~non_space])
    is_boundary[offsets] = True
    if punctuation:
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        candidates = 1 + np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & non_space[1:])
        is_boundary[candidates[np.isin(data[candidates], list(punctuation))]] = True
    is_start = non_space & is_boundary[:-1]
    packed = data[non_space]
    words = to_string_array(
        packed, np.append(np.flatnonzero(is_start[non_space]), len(packed))
    )
    return words, np.searchsorted(np.flatnonzero(is_start), offsets)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list's values along axis 0. An empty list sums to 0."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return totals
