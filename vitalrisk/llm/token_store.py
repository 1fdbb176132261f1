"""Store a corpus as a single stream of token ids with random access to any token.

A store is a directory with two tables. Each row of `segments` holds a batch of whole documents:
their ids, lengths and tokens, encoded as directly addressable codes. `parts` records the starting
stream offset of each partition. Both are uncompressed Parquet, so Spark's commit protocol protects
them against failed and retried tasks on any file system. `parts` is written last and marks the
store as complete.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from vitalrisk.llm.addressable_codes import CHUNK_WIDTHS, CODES_SCHEMA, AddressableCodes
from vitalrisk.llm.arrays import (
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    split_words,
)
from vitalrisk.llm.tasks import broadcast_model, slice_batches, sanitise_text
from vitalrisk.llm.word_cache import WordCache
from vitalrisk.runtime import materialize, create_local_df

SEGMENTS = f"part int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, {CODES_SCHEMA}"
PARTS = "part int, part_start bigint"
# Segment rows are large, so the writer must check the row group size after every row.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
# Split patterns and normalisers known to give the same result per word as on the whole text.
_WORD_PATTERNS = {r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORD_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_POSITIONS_PER_PAGE = 1 << 20


def _ignores_whitespace(config: dict) -> bool:
    """Return whether the tokenizer's first step is guaranteed to split on and drop whitespace."""
    normaliser = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    return (
        first_step.get("pattern", {}).get("Regex") in _WORD_PATTERNS
        and (first_step["behavior"], first_step["invert"]) == ("Removed", True)
        and all(
            step in _WORD_NORMALISERS
            for step in normaliser.get("normalizers", [normaliser])
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Encode texts with a `tokenizers` file, caching per word when that gives identical output."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(self.tokenizer.to_str())
        self.cache = (
            WordCache(bytes_at_once=8192) if _ignores_whitespace(config) else None
        )
        # Splitting punctuation from words saves cache entries, but special tokens must stay intact.
        special_chars = "".join(token["content"] for token in config["added_tokens"])
        self.signs = "".join(
            char for char in string.punctuation if char not in special_chars
        ).encode()
        suffix = config["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if self.cache:
            return self.cache.encode(
                *split_words(texts, self.signs), self._encode_words
            )
        return pa.array(
            [self._ids(text) for text in texts.tolist()], pa.list_(pa.int32())
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, joining alphabetic ones into one text, which is twice as fast as a list."""
        strings = words.to_numpy(zero_copy_only=False)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        ids = self._ids(" ".join(strings[is_alpha]))
        word_ends = 1 + np.flatnonzero(self.ends_word[ids])
        if len(word_ends) != is_alpha.sum():
            return self._encode_listed(strings)
        parts = [
            to_list_array(ids, np.append(0, word_ends)),
            self._encode_listed(strings[~is_alpha]),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~is_alpha, kind="stable"))
        )

    def _encode_listed(self, words: np.ndarray) -> pa.Array:
        encoding = self.tokenizer.encode(
            list(words), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_list_array(np.array(encoding.ids, np.int32), offsets)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    chunk_bits: int = 4,
    segment_bytes: int = 6 << 20,
) -> None:
    """Tokenise `(doc_id, text)` into a new store at `path`, in ascending `doc_id` order.

    `eos_token_id` is appended to every document, so a null or empty text yields only that token.
    Rows with duplicate ids are all written, ordered by text hash, and null ids sort last. Each
    segment holds about `segment_bytes` of text. The sort is the only shuffle.
    """
    if chunk_bits not in CHUNK_WIDTHS:
        raise ValueError(f"chunk_bits must be one of {CHUNK_WIDTHS}")
    spark = docs.sparkSession
    get_encoder = broadcast_model(spark, TextEncoder(tokenizer_file))
    schema = to_arrow_schema(StructType.fromDDL(SEGMENTS))

    def encode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in slice_batches(batches, "text", segment_bytes):
            ids, bounds = unpack_list_array(get_encoder().encode(batch["text"]))
            codes = AddressableCodes.encode(
                np.insert(ids, bounds[1:], eos_token_id), chunk_bits
            )
            doc_metadata = {
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": np.diff(bounds) + 1,
            }
            row = {"part": partition_id, "offset": offset} | doc_metadata | vars(codes)
            yield pa.RecordBatch.from_pylist([row], schema)
            offset += codes.n_tokens

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    writer = sorted_texts.mapInArrow(encode_segments, SEGMENTS).write.options(
        **_FILE_OPTIONS
    )
    writer.parquet(f"{path}/segments")

    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    token_counts = sorted(segments.groupBy("part").sum("n_tokens").collect())
    starts = lengths_to_offsets([total for _, total in token_counts]).tolist()
    parts = create_local_df(
        spark, [(part, start) for (part, _), start in zip(token_counts, starts)], PARTS
    )
    parts.write.parquet(f"{path}/parts", compression="none")


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's segments, adding `start`, the stream position of each one's first token."""
    parts = F.broadcast(spark.read.schema(PARTS).parquet(f"{path}/parts"))
    segments = (
        spark.read.schema(SEGMENTS).parquet(f"{path}/segments").join(parts, "part")
    )
    return segments.withColumn("start", F.expr("part_start + offset"))


def _iter_segment_codes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, AddressableCodes]]:
    field_names = AddressableCodes.__match_args__
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            yield row, AddressableCodes(*(row[name] for name in field_names))


def read_documents(
    spark: SparkSession,
    path: str,
    column: str = "ids array<int>",
    convert: Callable[[np.ndarray], object] = np.ndarray.tolist,
) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for every document in a store.

    To return a derived value such as a checksum without moving the ids out of the task, pass its
    DDL definition as `column` and a `convert` function that computes it from a document's token
    ids (32-bit, little-endian).
    """
    schema_ddl = f"doc_id bigint, start bigint, n_tokens bigint, {column}"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, codes in _iter_segment_codes(batches):
            starts = lengths_to_offsets(row["lengths"])[:-1]
            values = [convert(ids) for ids in np.split(codes.decode(), starts[1:])]
            arrays = [row["doc_ids"], row["start"] + starts, row["lengths"], values]
            yield pa.record_batch(arrays, schema=schema)

    return read_segments(spark, path).mapInArrow(decode_documents, schema_ddl)


def _prune_segments(
    segments: DataFrame, requested: DataFrame, max_listed: int
) -> DataFrame:
    """Add a pushdown filter so that Parquet skips row groups with no `requested` position.

    Matching segments are located using only their metadata columns. If more than `max_listed`
    match, fall back to a full scan of the store, which gives the same result.
    """
    has_position = F.expr("exists(positions, p -> p >= start AND p < start + n_tokens)")
    matched = (
        segments.join(requested, "page")
        .where(has_position)
        .select("part", "offset")
        .distinct()
    )
    segment_keys = matched.limit(max_listed + 1).collect()
    if len(segment_keys) > max_listed:
        return segments
    if not segment_keys:
        return segments.limit(0)
    parts, offsets = (
        ", ".join(map(str, sorted(set(values)))) for values in zip(*segment_keys)
    )
    return segments.where(f"part IN ({parts}) AND offset IN ({offsets})")


def lookup_tokens(
    positions: DataFrame, path: str, max_listed: int = 50_000
) -> DataFrame:
    """Return `(position, token_id)` for each distinct `position` within a store's stream.

    Positions are grouped by page and joined to the segments that overlap each page. Tokens are then
    read through the rank directories without decoding whole segments. If the positions fall in at
    most `max_listed` segments, the codes of other segments are not read. Null and out-of-range
    positions are dropped.
    """
    page_size = _POSITIONS_PER_PAGE
    requested = materialize(
        positions.select(F.col("position").cast("bigint"))
        .groupBy(F.expr(f"position DIV {page_size}").alias("page"))
        .agg(F.collect_set("position").alias("positions"))
    )
    pages = F.expr(
        f"explode(sequence(start DIV {page_size}, (start + n_tokens - 1) DIV {page_size}))"
    )
    segments = read_segments(positions.sparkSession, path).drop("doc_ids", "lengths")

    def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, codes in _iter_segment_codes(batches):
            offsets = np.array(row["positions"], np.int64) - row["start"]
            offsets = offsets[(offsets >= 0) & (offsets < codes.n_tokens)]
            arrays = [offsets + row["start"], codes.at(offsets).astype(np.int32)]
            yield pa.record_batch(arrays, names=["position", "token_id"])

    matched = _prune_segments(
        segments.withColumn("page", pages), requested, max_listed
    ).join(requested, "page")
    return matched.mapInArrow(read_tokens, "position bigint, token_id int")
