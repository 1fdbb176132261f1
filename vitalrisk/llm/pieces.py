"""SentencePiece encoding and decoding of a DataFrame's text column, without a shuffle.

The `sentencepiece` library is only used to read the model file. Segmentation is implemented in
`lattice` and produces the same ids as the library. Each batch segments only the distinct words
that are not already in the worker's cache.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitalrisk.llm import arrays
from vitalrisk.llm.lattice import NO_PIECE, MergeTable, segment
from vitalrisk.llm.tasks import map_texts, broadcast_model
from vitalrisk.llm.word_cache import WordCache

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
_SLICE_BYTES = 2 << 20


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        processor = SentencePieceProcessor(model_file=model_file)
        self.unknown_id = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = " A  ﬁ\u00a0e\u0301\n"
        if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                f"{model_file} normalises text, so decoding could not restore it"
            )
        if self.unknown_id in self.byte_ids:
            raise ValueError(f"{model_file} has no byte fallback")

        ids, scores, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id):
                surfaces.append(b"")
            elif processor.is_unknown(piece_id):
                surfaces.append(UNKNOWN_SURFACE.encode())
            else:
                surfaces.append(piece.encode())
                ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
        if any(re.search(r"[^ ] |.\n|\n.", piece, re.DOTALL) for piece in ids):
            raise ValueError(f"{model_file} has pieces that span words or lines")
        self.merges = MergeTable(ids, scores)
        self.surfaces = pa.array(surfaces, pa.binary())
        self.opens_word = np.zeros(len(surfaces), bool)
        self.opens_word[
            [piece_id for piece, piece_id in ids.items() if piece[0] == " "]
        ] = True
        self.cache = WordCache(bytes_at_once=96 << 10, max_bytes=16 << 20)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        dummy_prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        unescaped = pc.replace_substring(texts, SPACE_MARK, " ")
        data, offsets = arrays.unpack_string_array(
            pc.binary_join_element_wise(dummy_prefix, unescaped, "")
        )
        is_space, is_newline = data == 0x20, data == 0x0A
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_string_array(data, boundaries)
        return self.cache.encode(
            words, np.searchsorted(boundaries, offsets), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chars, offsets = arrays.code_points(words)
        ends, pieces = segment(chars, offsets, self.merges)
        # Out-of-vocabulary characters fall back to their UTF-8 bytes.
        is_unknown = pieces == NO_PIECE
        unknown_chars = chars[ends[is_unknown] - 1]
        counts = np.ones(len(pieces), np.int64)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(pieces, counts)
        fallback_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == NO_PIECE] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        first_piece = np.searchsorted(ends, offsets, "right")
        return arrays.to_list_array(ids, arrays.lengths_to_offsets(counts)[first_piece])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = arrays.unpack_list_array(id_lists)
        in_range = (ids >= 0) & (ids < len(self.surfaces))
        ids = np.where(in_range, ids, self.unknown_id).astype(np.int32)
        data, byte_offsets = arrays.unpack_string_array(self.surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        # Strip the dummy prefix space added by encoding from the first token that has any text.
        has_text = starts < ends
        starts[has_text] += self.opens_word[
            ids[np.searchsorted(byte_offsets, starts[has_text], "right") - 1]
        ]
        # Control tokens have no text, but the bytes around one must not merge into a character.
        control_offsets = byte_offsets[:-1][np.diff(byte_offsets) == 0]
        texts = []
        for start, end, low, high in zip(
            starts, ends, *np.searchsorted(control_offsets, [starts, ends])
        ):
            spans = pairwise([start, *control_offsets[low:high], end])
            texts.append("".join(_decode_utf8(data[a:b]) for a, b in spans))
        return pa.array(texts, pa.string())


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", str(data, "utf-8", "surrogateescape")
        )


def encode_pieces(
    docs: DataFrame, model_file: str, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenise each text, returning `keep_cols` plus `ids`, `n_tokens` and `round_trip`.

    Null or empty text produces no ids. `round_trip` is true if decoding the ids restores the text.
    It is false only for text containing U+2581, which SentencePiece treats as a space.
    """
    get_model = broadcast_model(docs.sparkSession, PieceModel(model_file))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_model().encode(texts)
        round_trip = pc.equal(get_model().decode(ids), texts)
        return [ids, pc.list_value_length(ids).cast(pa.int64()), round_trip]

    result_schema = "ids array<int>, n_tokens bigint, round_trip boolean"
    return map_texts(
        docs, encode_batch, result_schema, keep_cols, slice_bytes=_SLICE_BYTES
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing one.

    Null lists and control ids decode to an empty string. Null and out-of-range ids decode as the
    unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    get_model = broadcast_model(encoded_df.sparkSession, PieceModel(model_file))
    decode_udf = F.arrow_udf(lambda ids: get_model().decode(ids), "string")
    return encoded_df.withColumn("text", decode_udf("ids"))
