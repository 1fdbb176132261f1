"""Skew-resistant joins, group aggregates and id filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalrisk.runtime import materialize, parallelism

FILTER_WORDS = 1 << 20


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(parallelism(df.sparkSession)))
    )


def salted_join(df: DataFrame, table: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Join `df` to `table` on a salted `key`. `table` must have one row for every key in `df`.

    Lookup rows are replicated only for salts that occur with their key, so rare keys do not fan out.
    """
    salted = _with_salt(df, salt_by)
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    lookup_cols = [name for name in table.columns if name != key]
    return salted.join(replicated, [key, "_salt"]).select(*df.columns, *lookup_cols)


def with_group_min(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add each group's minimum `value` as `least` and its row count as `group_size`.

    Keys must not be null. Groups are salted by `value` and pre-aggregated per salt. The combined
    result is joined back on key and salt, so no task receives an entire large group.
    """
    salted = _with_salt(df, value)
    window = Window.partitionBy(*keys)
    aggregates = (
        salted.groupBy(*keys, "_salt")
        .agg(F.min(value).alias("least"), F.count("*").alias("group_size"))
        .withColumns(
            {
                "least": F.min("least").over(window),
                "group_size": F.sum("group_size").over(window),
            }
        )
    )
    return salted.join(aggregates, [*keys, "_salt"]).select(
        *df.columns, "least", "group_size"
    )


def _bitmap_position() -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for `doc_id`.

    Ids in the same block of 64 map to distinct bits of the same word.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))
    block_hash = F.xxhash64(F.shiftright(doc_id, 6))
    bit_index = (
        doc_id.bitwiseXOR(F.shiftright(block_hash, 32)).bitwiseAND(63).cast("int")
    )
    one = F.lit(1).cast("bigint")
    return F.pmod(block_hash, F.lit(FILTER_WORDS)), F.call_function(
        "shiftleft", one, bit_index
    )


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` may be in `ids` and rows whose id definitely is not.

    This avoids shuffling the text of definite non-matches. The broadcast bitmap has at most
    `FILTER_WORDS` rows of 64 bits, and its false positive rate rises as it fills.
    """
    word_index, bit_mask = _bitmap_position()
    bitmap = materialize(
        ids.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed = docs.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    hit = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed.where(hit).drop(*bitmap.columns), probed.where(~hit).drop(
        *bitmap.columns
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` by `decisions`, one `(doc_id, kept)` per row, preserving all columns.

    Rows that share an id (including null) are retained if any of them is kept, so id collisions
    never lose text. The result is deduplicated on id and text.
    """
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    affected = materialize(
        decisions.groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
        .where("NOT kept OR n > 1")
    )
    candidates, unaffected = split_by_ids(packed, affected)
    affected_ids = affected.withColumnRenamed("doc_id", "id")
    same_id = F.expr("doc_id <=> id")
    retained = unaffected.union(candidates.join(affected_ids, same_id, "left_anti"))
    if not (duplicate_ids := affected_ids.where("kept")).isEmpty():
        window = Window.partitionBy("doc_id", "row.text").orderBy(
            F.col("row").cast("string")
        )
        duplicates = candidates.join(duplicate_ids, same_id, "left_semi")
        deduplicated = duplicates.withColumn("copy", F.row_number().over(window)).where(
            "copy = 1"
        )
        retained = retained.union(deduplicated.drop("copy"))
    return retained.select("row.*")
