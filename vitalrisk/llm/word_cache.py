"""Per-word token cache, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalrisk.llm.arrays import to_list_array, unpack_list_array
from vitalrisk.llm.tasks import split_spans_by_size


class WordCache:
    """Cache of token ids by word, limited to `max_bytes`. It affects speed only, never results."""

    def __init__(self, bytes_at_once: int, max_bytes: int = 32 << 20):
        self.bytes_at_once = bytes_at_once
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        words: pa.Array,
        offsets: np.ndarray,
        tokenize: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return one list of token ids per text. `offsets` marks where each text's words start.

        `tokenize` receives cache misses in batches of about `bytes_at_once` bytes and returns a
        list of ids for each word.
        """
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        spans = split_spans_by_size(
            pc.binary_length(misses).to_numpy(), self.bytes_at_once
        )
        lookup = pa.concat_arrays(
            [self.ids, *(tokenize(misses[start:end]) for start, end in spans)]
        )
        self._remember(pa.concat_arrays([self.words, misses]), lookup)
        ids, word_offsets = unpack_list_array(
            lookup.take(cache_indices).take(encoded.indices)
        )
        return to_list_array(ids, word_offsets[offsets])

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Evict the newest entries first, since frequent words tend to be seen early.
        n_bytes = words.nbytes + ids.nbytes
        limit = (
            len(words) * self.max_bytes * 3 // (4 * n_bytes)
            if n_bytes > self.max_bytes
            else None
        )
        self.words, self.ids = words[:limit], ids[:limit]
