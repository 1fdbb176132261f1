"""Segment a batch of words into byte-pair encoding (BPE) pieces using a suffix array and a lattice.

The words are concatenated and their suffixes sorted. Two binary searches per piece find all its
occurrences, which form the edges of a lattice over character positions. The edges are sorted by
position and relaxed from left to right, vectorised across all words.

BPE scores are merge priorities, so the highest-scoring path is not the model's segmentation. The
correct path is the unique one on which no adjacent pieces would have merged across their boundary
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). An edge therefore updates its
end position only if it is compatible with the preceding piece, which holds for exactly one incoming
edge per position.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vitalrisk.llm.arrays import lengths_to_offsets, ranges
from vitalrisk.llm.tasks import split_spans_by_size

NO_PIECE = -1
# Below this many edges per step, a plain loop is faster than vectorised operations.
_SMALL_EDGE_COUNT = 48


def _find_last_merge(piece: str, scores: Mapping[str, float]) -> list[str] | None:
    """Run BPE on a piece's text and return the parts of its final merge, or None if unreachable."""
    parts = list(piece)
    while len(parts) > 2:
        pair_scores = [scores.get(a + b, -np.inf) for a, b in pairwise(parts)]
        best = pair_scores.index(max(pair_scores))
        if pair_scores[best] == -np.inf:
            return None
        if pair_scores[best] < scores[piece]:
            raise ValueError(
                f"not a byte-pair model: {piece!r} outranks a part of itself"
            )
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


class MergeTable:
    """BPE merge rules as arrays indexed by piece id, with a trailing sentinel for `NO_PIECE`."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        size = max(ids.values()) + 2
        self.length = np.zeros(size, np.int32)
        self.left = np.arange(size, dtype=np.int32)
        self.right = np.arange(size, dtype=np.int32)
        # Merge rank (lowest first): -inf for characters, inf for `NO_PIECE` and unreachable pieces.
        self.time = np.full(size, np.inf, np.float32)
        vocab = []
        for piece, piece_id in sorted(ids.items()):
            parts = _find_last_merge(piece, scores)
            if parts is None:
                continue
            if not all(part in ids for part in parts):
                raise ValueError(
                    f"{piece!r} has a character that is not a piece itself"
                )
            self.length[piece_id] = len(piece)
            self.time[piece_id] = -scores[piece] if len(piece) > 1 else -np.inf
            self.left[piece_id], self.right[piece_id] = ids[parts[0]], ids[parts[-1]]
            vocab.append(piece)
        self.longest = max(map(len, vocab))
        self.ids = np.array([ids[piece] for piece in vocab], np.int32)
        self.pairs = np.unique(
            [ord(a) << 21 | ord(b) for text in vocab for a, b in pairwise(text)]
        )
        # Lexicographic bounds for a prefix search on each piece, up to the maximum piece length.
        self.lowest = np.array(vocab)
        self.highest = np.array(
            [piece.ljust(self.longest, "\U0010ffff") for piece in vocab]
        )


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least their first `depth` characters.

    Uses a variant of prefix doubling in which each pass packs as many ranks as fit in the sort key.
    """
    rank = np.cumsum(np.bincount(text) > 0)[text]
    prefix_length = 1
    while True:
        rank_bits = int(rank.max()).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        key = np.zeros(len(text), np.int64)
        for slot in range(ranks_per_key):
            shifted_ranks = rank[slot * prefix_length :]
            key <<= rank_bits
            key[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(key)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)


def find_edges(text: np.ndarray, merges: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and piece id of every piece occurrence in `text`."""
    order = suffix_array(text, merges.longest)
    windows = sliding_window_view(np.pad(text, (0, merges.longest)), merges.longest)
    suffixes = windows[order].view(merges.lowest.dtype).ravel()
    first_match = np.searchsorted(suffixes, merges.lowest, "left")
    counts = np.searchsorted(suffixes, merges.highest, "right") - first_match
    return order[ranges(first_match, counts)], np.repeat(merges.ids, counts)


class Lattice:
    """A lattice of the piece occurrences within each word of a concatenated batch."""

    def __init__(self, text: np.ndarray, offsets: np.ndarray, merges: MergeTable):
        self.merges, self.size = merges, len(text)
        starts, pieces = find_edges(text, merges)
        ends = starts + merges.length[pieces]
        in_word = ends <= np.repeat(offsets[1:], np.diff(offsets))[starts]
        self.starts = starts[in_word]
        self.ends = ends[in_word]
        self.pieces = pieces[in_word]
        self.piece_at = np.full((merges.longest + 2, self.size), NO_PIECE, np.int32)
        self.piece_at[self.ends - self.starts, self.starts] = self.pieces
        # Positions that no edge crosses lie on every path, so they split the lattice into
        # independent spans. An out-of-vocabulary character forms its own span.
        max_end = np.arange(1, self.size + 1)
        np.maximum.at(max_end, self.starts, self.ends)
        is_cut = np.maximum.accumulate(max_end) == np.arange(1, self.size + 1)
        self.cuts = np.append(0, 1 + np.flatnonzero(is_cut))

    def _can_follow(
        self, left: np.ndarray, right: np.ndarray, boundary: np.ndarray
    ) -> np.ndarray:
        """Check whether both pieces of each pair form before any merge crosses their `boundary`.

        Repeatedly undoes the later of the two pieces' merges. A pair is invalid if the pieces now
        adjacent to the boundary would have merged before the undone merge. Ties go to the leftmost.
        """
        merges = self.merges
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        undone_rank, left_is_later = np.inf, np.True_
        while pending.size:
            left_length = merges.length[left]
            pair_length = np.minimum(
                left_length + merges.length[right], merges.longest + 1
            )
            cross_rank = merges.time[self.piece_at[pair_length, boundary - left_length]]
            conflict = (cross_rank < undone_rank) | (
                (cross_rank == undone_rank) & ~left_is_later
            )
            is_valid[pending[conflict]] = False
            active = np.flatnonzero(~conflict & (pair_length > 2))
            pending = pending[active]
            left = left[active]
            right = right[active]
            boundary = boundary[active]
            left_rank = merges.time[left]
            right_rank = merges.time[right]
            undone_rank = np.maximum(left_rank, right_rank)
            left_is_later = left_rank > right_rank
            left = np.where(left_is_later, merges.right[left], left)
            right = np.where(left_is_later, right, merges.left[right])
        return is_valid

    def _relax(self) -> np.ndarray:
        """Return backpointers: the last piece in each span's segmentation up to each position."""
        depth = np.arange(self.size) - np.repeat(self.cuts[:-1], np.diff(self.cuts))
        step = depth[self.ends - 1].astype(np.min_scalar_type(depth.max()))
        order = np.argsort(step, kind="stable")
        starts = self.starts[order]
        ends = self.ends[order]
        pieces = self.pieces[order]
        is_span_start = depth[starts] == 0
        last_piece = np.full(self.size + 1, NO_PIECE, np.int32)
        cursor = 0
        for step_end in lengths_to_offsets(np.bincount(step))[1:]:
            if step_end - cursor < _SMALL_EDGE_COUNT:
                break
            is_valid = is_span_start[cursor:step_end].copy()
            inner = cursor + np.flatnonzero(~is_valid)
            is_valid[inner - cursor] = self._can_follow(
                last_piece[starts[inner]], pieces[inner], starts[inner]
            )
            last_piece[ends[cursor:step_end][is_valid]] = pieces[cursor:step_end][
                is_valid
            ]
            cursor = step_end
        pair_cache: dict[tuple[int, int], bool] = {}
        for edge in range(cursor, len(starts)):
            pair = last_piece.item(starts.item(edge)), pieces.item(edge)
            if not is_span_start[edge] and pair not in pair_cache:
                pair_cache[pair] = self._can_follow(
                    *np.array([[*pair, starts[edge]]]).T
                ).item()
            if is_span_start[edge] or pair_cache[pair]:
                last_piece[ends[edge]] = pair[1]
        return last_piece

    def path(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the path's edge ends and piece ids in order. Unknown characters get `NO_PIECE`."""
        last_piece = self._relax()
        on_path = np.zeros(self.size + 1, bool)
        on_path[self.cuts] = True
        stride = np.maximum(self.merges.length, 1)
        position = self.cuts[1:]
        while position.size:
            position = position - stride[last_piece[position]]
            position = position[~on_path[position]]
            on_path[position] = True
        ends = np.flatnonzero(on_path)[1:]
        return ends, last_piece[ends]


def segment(
    text: np.ndarray, offsets: np.ndarray, merges: MergeTable, chunk_size: int = 1 << 17
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `Lattice.path` for concatenated words, in chunks of about `chunk_size` characters.

    Longer words are split between two characters that are not adjacent in any piece.
    """
    if len(text) > chunk_size:
        bigrams = text[:-1].astype(np.int64) << 21 | text[1:]
        offsets = np.union1d(
            offsets, 1 + np.flatnonzero(~np.isin(bigrams, merges.pairs))
        )
    ends, pieces = [], []
    for first, last in split_spans_by_size(np.diff(offsets), chunk_size):
        start, stop = offsets[first], offsets[last]
        chunk_path = Lattice(
            text[start:stop], offsets[first : last + 1] - start, merges
        ).path()
        ends.append(start + chunk_path[0])
        pieces.append(chunk_path[1])
    return np.concatenate(ends), np.concatenate(pieces)
