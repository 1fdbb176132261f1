"""Held-out fold assignment and bounded sampling for model training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalrisk.llm.tasks import sanitise_text
from vitalrisk.operators.groups import with_group_stats
from vitalrisk.runtime import materialize, create_local_df


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row is in `fold`, by the CRC-32 of `doc_id` as text. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_sampled_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `(doc_id, text, label)` for up to `max_rows` labelled ids, sampled by hash.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The sampled labels
    are broadcast to avoid shuffling the text.
    """
    sampled_labels = (
        labels.where(
            F.col("doc_id").isNotNull() & F.col(label_col).cast("double").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", sanitise_text().alias("text"))
    return texts.join(F.broadcast(materialize(sampled_labels)), "doc_id")


def collect_texts(
    df: DataFrame, rows_per_label: int, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a stratified sample of distinct texts from `(doc_id, text, label)` rows.

    About `rows_per_label` are sampled from each label by hash in one scan of the texts, up to
    `max_rows` and `max_bytes` in total. Labels are interleaved so that rare ones stay represented.
    Texts that exceed the remaining byte budget are skipped rather than truncated.
    """
    label_counts = df.groupBy("label").agg(F.count("*").alias("n"))
    # Hashes are uniform, so they approximate a row's rank within its label without a sort.
    approx_rank = (F.xxhash64("doc_id", "text") / float(2**64) + 0.5) * F.col("n")
    sampled_df = materialize(
        with_group_stats(df, label_counts, ["label"])
        .where(approx_rank <= rows_per_label)
        .groupBy("text", "label")
        .agg(F.min(approx_rank).alias("turn"))
        .withColumn("lot", F.xxhash64("text", "label"))
    )
    sizes = sampled_df.selectExpr("turn", "lot", "octet_length(text)")
    selected_hashes, remaining_bytes = [], max_bytes
    for _, row_hash, size in sizes.orderBy("turn", "lot").limit(max_rows).collect():
        if size <= remaining_bytes:
            selected_hashes.append((row_hash,))
            remaining_bytes -= size
    selected_df = F.broadcast(
        create_local_df(df.sparkSession, selected_hashes, "lot bigint")
    )
    return sampled_df.join(selected_df, "lot", "left_semi").toArrow().sort_by("lot")
