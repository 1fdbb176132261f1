"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant first. Level k stores the k-th chunk of every
value that has one, plus a continuation bitmap. The rank of a set bit is the value's index in the
next level, and a directory of cumulative counts gives that rank in constant time. This allows
random access to any value in a few lookups, without decoding its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CODES_SCHEMA = (
    "n_tokens bigint, chunk_bits int, symbols binary, "
    "chunks array<binary>, bitmaps array<binary>, ranks array<binary>"
)
CHUNK_WIDTHS = (1, 2, 4, 8)
# The rank directory has one entry per 512 bits, a 12.5% overhead on each bitmap.
_WORDS_PER_RANK = 8


def _pack(chunks: np.ndarray, bits: int) -> bytes:
    lanes = np.pad(chunks, (0, -len(chunks) % (8 // bits))).reshape(-1, 8 // bits)
    packed = lanes[:, 0].copy()
    for lane in range(1, 8 // bits):
        packed |= lanes[:, lane] << lane * bits
    return packed.tobytes()


def _unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    packed = np.frombuffer(data, np.uint8)
    lanes = [packed >> shift & 2**bits - 1 for shift in range(0, 8, bits)]
    return np.stack(lanes, axis=1).ravel()[:count]


@dataclass(frozen=True)
class AddressableCodes:
    """A sequence of token ids, encoded as indices into `symbols` (sorted by descending frequency).

    Integers are little-endian: 32-bit in `symbols` and 64-bit in `ranks`. Chunks and bitmaps are
    packed least significant bit first. The last level has no bitmap.
    """

    n_tokens: int
    chunk_bits: int
    symbols: bytes
    chunks: list[bytes]
    bitmaps: list[bytes]
    ranks: list[bytes]

    @classmethod
    def encode(cls, ids: np.ndarray, chunk_bits: int) -> AddressableCodes:
        counts = np.bincount(ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        code_by_id = np.zeros(len(counts), np.min_scalar_type(len(symbols)))
        code_by_id[symbols] = np.arange(len(symbols))
        remaining = code_by_id.take(ids)
        chunk_mask = 2**chunk_bits - 1
        chunks, bitmaps, ranks = [], [], []
        while True:
            chunks.append(_pack((remaining & chunk_mask).astype(np.uint8), chunk_bits))
            has_next = remaining > chunk_mask
            if not has_next.any():
                symbol_table = symbols.astype("<u4").tobytes()
                return cls(len(ids), chunk_bits, symbol_table, chunks, bitmaps, ranks)
            padded = np.pad(has_next, (0, -len(remaining) % (64 * _WORDS_PER_RANK)))
            words = np.packbits(padded, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words).reshape(-1, _WORDS_PER_RANK).sum(axis=1)
            bitmaps.append(words.tobytes())
            ranks.append((np.cumsum(popcounts) - popcounts).astype("<i8").tobytes())
            remaining = remaining.compress(has_next) >> chunk_bits

    def decode(self) -> np.ndarray:
        """Decode all token ids in their original order."""
        symbols = np.frombuffer(self.symbols, "<u4")
        continuation_indices = [
            np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little") > 0
            )
            for bitmap in self.bitmaps
        ]
        counts = [self.n_tokens, *map(len, continuation_indices)]
        levels = [
            _unpack(data, self.chunk_bits, count).astype(
                np.min_scalar_type(len(symbols))
            )
            for data, count in zip(self.chunks, counts)
        ]
        for level in reversed(range(len(continuation_indices))):
            levels[level][continuation_indices[level]] |= (
                levels[level + 1] << self.chunk_bits
            )
        return symbols.take(levels[0])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at `positions` without decoding the rest of the sequence."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= self.n_tokens)).any():
            raise IndexError(f"positions must be from 0 to {self.n_tokens - 1}")
        codes = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        for level, data in enumerate(self.chunks):
            byte_idx, shift = np.divmod(indices * self.chunk_bits, 8)
            chunk = (
                np.frombuffer(data, np.uint8)[byte_idx] >> shift
                & 2**self.chunk_bits - 1
            )
            codes[pending] |= chunk << level * self.chunk_bits
            if level < len(self.bitmaps):
                bitmap = np.frombuffer(self.bitmaps[level], np.uint8)
                has_next = (bitmap[indices // 8] >> indices % 8 & 1) == 1
                pending = pending[has_next]
                indices = self._rank(level, indices[has_next])
        return np.frombuffer(self.symbols, "<u4")[codes]

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in a level's bitmap."""
        block_idx, bit_offset = np.divmod(positions, 64 * _WORDS_PER_RANK)
        words = np.frombuffer(self.bitmaps[level], "<u8").reshape(-1, _WORDS_PER_RANK)[
            block_idx
        ]
        prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        )
        prefix_masks = np.array([2**bits - 1 for bits in range(65)], np.uint64)
        popcounts = np.bitwise_count(words & prefix_masks[prefix_bits]).sum(
            axis=1, dtype=np.int64
        )
        return np.frombuffer(self.ranks[level], "<i8")[block_idx] + popcounts
