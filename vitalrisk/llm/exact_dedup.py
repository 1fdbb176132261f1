"""Exact deduplication: group by a 128-bit hash, then compare bytes within each group.

Uses only built-in DataFrame functions. Grouping shuffles only ids and hashes. Text is shuffled only
for the comparison, and map-side aggregation reduces that to one copy per group per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrisk.llm.skew import filter_kept_documents, split_by_ids, with_group_min
from vitalrisk.runtime import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def _hash_documents(docs: DataFrame, hash_bytes: int) -> DataFrame:
    text = F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return (
        docs.select("doc_id", text.cast("binary").alias("content"))
        .withColumn("sha256", F.unhex(F.sha2("content", 256)))
        .withColumn("hash", F.substring("sha256", 1, hash_bytes))
    )


def find_exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, sha256)` for every `(doc_id, text)` row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. The smallest id in each group is kept, and a null id only if the group has no other.
    Duplicate rows each count towards `group_size`. `sha256` is the binary digest of the normalised
    text, and its first `hash_bytes` bytes are the grouping key. A shorter key causes more hash
    collisions but does not change the result.
    """
    hashes = materialize(_hash_documents(docs, hash_bytes).drop("content"))
    groups = materialize(with_group_min(hashes, ["hash"], "doc_id"))

    candidate_docs, _ = split_by_ids(
        docs.select("doc_id", "text"), groups.where("group_size > 1")
    )
    contents = _hash_documents(candidate_docs, hash_bytes)
    distinct_counts = (
        contents.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = materialize(distinct_counts.where("count > 1").select("hash"))
    if not collisions.isEmpty():
        colliding_docs = contents.join(collisions, "hash", "left_semi")
        regrouped = with_group_min(colliding_docs, ["hash", "content"], "doc_id").drop(
            "content"
        )
        groups = groups.join(collisions, "hash", "left_anti").unionByName(regrouped)

    return groups.selectExpr(
        "doc_id", "least AS keep_id", "group_size", "doc_id <=> least AS kept", "sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per duplicate group, with all its columns. Repeated rows are kept once."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
