"""SimHash near-duplicate detection using covering locality-sensitive hashing (LSH).

Pagh, "Locality-sensitive Hashing without False Negatives" (2016): assign each bit position a
non-zero vector of r + 1 bits, and let the mask of table v select the positions whose vector has an
odd dot product with v. For any r vectors, some v is orthogonal to all of them, so fingerprints
within Hamming distance r share a bucket in that table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitalrisk.llm.arrays import ranges
from vitalrisk.llm.components import connected_components, contract_edges
from vitalrisk.llm.skew import filter_kept_documents, salted_join, with_group_min
from vitalrisk.llm.tasks import map_texts
from vitalrisk.runtime import materialize, parallelism, create_local_df

HASH_SEED = 42
MAX_RADIUS = 7
MAX_BROADCAST_BUCKETS = 500_000
# Buckets up to this size use vectorised pairwise comparison; larger ones are flood-filled in turn.
_SMALL_BUCKET = 24
_PROBES_PER_FULL_BUCKET = 64
_COMPARISONS_AT_ONCE = 1 << 20
_SHINGLES_AT_ONCE = 65_535


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (block := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")).size:
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += block.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `(doc_id, fingerprint)` with the 64-bit SimHash of each document.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Text is
    ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_texts(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(docs, hash_texts, "fingerprint bigint", ["doc_id"])


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit covering masks that each include `base_mask`.

    For any `radius` bit positions outside `base_mask`, at least one mask excludes them all.
    """
    n_tables = 2 ** (radius + 1) - 1
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    masks = []
    for table in range(1, n_tables + 1):
        bits = [
            bit
            for i, bit in enumerate(free_bits)
            if (table & (i % n_tables + 1)).bit_count() % 2
        ]
        masks.append(
            base_mask | sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)
        )
    return masks


def _bucketed(fingerprints: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Assign distinct fingerprints to a bucket in every LSH table, as `(fingerprint, mask)` rows.

    Buckets larger than about `bucket_rows` are split by a second covering of the bits their mask
    excludes. This leaves about 16 free bits, which bounds bucket size for any input. Sizes are
    estimated by sampling: a wrong estimate changes which bucket a pair shares but never loses it.
    """
    masks = covering_masks(radius)
    mask_col = F.explode(F.array(*[F.lit(mask).cast("bigint") for mask in masks]))
    key = F.expr("fingerprint & mask").alias("key")
    entries = fingerprints.withColumn("mask", mask_col)

    step = max(1, bucket_rows // _PROBES_PER_FULL_BUCKET)
    sample = fingerprints.where(F.xxhash64("fingerprint") % step == 0).withColumn(
        "mask", mask_col
    )
    sample_counts = sample.groupBy("mask", key).count()
    oversized = materialize(
        sample_counts.where(F.col("count") * step > bucket_rows).drop("count")
    )
    if not (n_oversized := oversized.count()):
        return entries

    keyed = entries.select("*", key)
    oversized = oversized.withColumn("crowded_mask", F.col("mask"))
    if n_oversized <= MAX_BROADCAST_BUCKETS:
        flagged = keyed.join(F.broadcast(oversized), ["mask", "key"], "left")
    else:
        n_salts = parallelism(fingerprints.sparkSession)
        replicated = oversized.selectExpr(
            "*", f"explode(sequence(0, {n_salts - 1})) AS salt"
        )
        salted = keyed.selectExpr("*", f"pmod(hash(fingerprint), {n_salts}) AS salt")
        flagged = salted.join(replicated, ["mask", "key", "salt"], "left")
    refined_masks = [(mask, covering_masks(radius, mask)) for mask in masks]
    refined_masks = create_local_df(
        fingerprints.sparkSession,
        refined_masks,
        "crowded_mask bigint, finer array<bigint>",
    )
    refined = flagged.join(F.broadcast(refined_masks), "crowded_mask", "left")
    return refined.selectExpr(
        "fingerprint", "explode(coalesce(finer, array(mask))) AS mask"
    )


def _flood_fill(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Return, for each fingerprint in a bucket, the lowest index in its connected component.

    Visited members leave the candidate set, so a dense cluster of near duplicates takes few passes.
    """
    roots = np.arange(len(fingerprints))
    unvisited = np.arange(len(fingerprints))
    while unvisited.size:
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while frontier.size and unvisited.size:
            batch_size = max(1, _COMPARISONS_AT_ONCE // unvisited.size)
            distances = np.bitwise_count(
                fingerprints[frontier[:batch_size], None] ^ fingerprints[unvisited]
            )
            is_near = (distances <= radius).any(axis=0)
            roots[unvisited[is_near]] = root
            frontier = np.append(frontier[batch_size:], unvisited[is_near])
            unvisited = unvisited[~is_near]
    return roots


def _find_bucket_edges(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> np.ndarray:
    """Return a `(2, n)` array of index pairs spanning the connected components of each bucket."""
    starts, sizes = bounds[:-1], np.diff(bounds)
    is_small = sizes <= _SMALL_BUCKET
    edges = [np.empty((2, 0), np.int64)]
    left = ranges(starts[is_small], sizes[is_small])
    end = np.repeat(bounds[1:][is_small], sizes[is_small])
    for offset in range(1, sizes[is_small].max(initial=0)):
        in_bucket = left + offset < end
        left, end = left[in_bucket], end[in_bucket]
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset]) <= radius
        ]
        edges.append(np.stack([matches, matches + offset]))
    for start, size in zip(starts[~is_small], sizes[~is_small]):
        roots = _flood_fill(fingerprints[start : start + size], radius)
        edges.append(start + np.stack([np.arange(size), roots]))
    return np.hstack(edges)


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted entries and bucket boundaries, rebatched so that no bucket is split."""
    remainder = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.hstack(
            [remainder, [column.to_numpy() for column in batch.columns]]
        )
        fingerprints, masks = entries
        is_boundary = (np.diff(masks) != 0) | (np.diff(fingerprints & masks) != 0)
        bounds = np.append(0, 1 + np.flatnonzero(is_boundary))
        yield entries, bounds
        remainder = entries[:, bounds[-1] :]
    yield remainder, np.array([0, remainder.shape[1]])


def _iter_edge_batches(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (fingerprints, _), bounds in _iter_complete_buckets(batches):
        edges = fingerprints[
            _find_bucket_edges(fingerprints.view(np.uint64), bounds, radius)
        ]
        yield pa.RecordBatch.from_arrays(
            list(contract_edges(*edges)), ["node", "other"]
        )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 4, bucket_rows: int = 4096
) -> DataFrame:
    """Add `component_id`, the minimum id in the connected component, to `(doc_id, fingerprint)`.

    Fingerprints are connected if their Hamming distance is at most `radius`. They are deduplicated
    first, and each bucket emits at most one edge per member. Rows with a null id are connected like
    any other; `component_id` is null only if every id in the component is null. `fingerprints` is
    read repeatedly, so it should be materialised.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"radius must be from 0 to {MAX_RADIUS}: each bit doubles the tables"
        )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    bucket_keys = [F.col("mask"), F.expr("fingerprint & mask")]
    edges = (
        _bucketed(distinct.select("fingerprint"), radius, bucket_rows)
        .repartition(*bucket_keys)
        .sortWithinPartitions(*reversed(bucket_keys))
        .mapInArrow(partial(_iter_edge_batches, radius), "node bigint, other bigint")
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    with_min_id = with_group_min(labelled, ["component"], "first_id")
    component_ids = with_min_id.select(
        "fingerprint", F.col("least").alias("component_id")
    )
    return salted_join(fingerprints, component_ids, "fingerprint", "doc_id")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id, kept)` for each `(doc_id, text)` row.

    `kept` is true where `doc_id` equals `component_id`. Null and empty texts share one component.
    """
    grouped = group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), radius
    )
    return grouped.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each component's kept document with all columns, deduplicating repeated rows."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, radius)
    )
