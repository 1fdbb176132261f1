"""Mix sources according to target weights, with word-level precision.

Each source's documents are ordered by hash. The mix includes as many full epochs of the source as
fit in its word budget, then follows that order until the remaining budget is used up.

The cumulative word count is computed in two stages: across hash buckets, then within the bucket
that contains the cutoff. Each stage sorts about sqrt(n) rows for a source with n documents. The
result is a single cutoff per source, so the text column is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalrisk.functions.draws import hash_bucket
from vitalrisk.functions.values import constant
from vitalrisk.operators.groups import with_group_stats
from vitalrisk.runtime import materialize, create_local_df

WeightingFn = Callable[[DataFrame], DataFrame]
_SPACE = r"[\x20\x09-\x0D]"
_SOLID = r"[^\x20\x09-\x0D]"


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightingFn:
    """Weight sources by name. Unlisted sources, including null, get `default`."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.try_element_at(
            constant(dict(weights), "map<string, double>"), "source"
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(float(default))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightingFn:
    """Assign `weights` round-robin to the sources in code-point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sorted_df = sources.orderBy(F.asc_nulls_last("source"))
        partitioned_df = materialize(
            sorted_df.withColumn("part", F.spark_partition_id())
        )
        counts = sorted(partitioned_df.groupBy("part").count().collect())
        offsets = zip(
            (part for part, _ in counts), accumulate((n for _, n in counts), initial=0)
        )
        offsets_df = create_local_df(
            sources.sparkSession, list(offsets), "part int, start bigint"
        )
        row_num = F.row_number().over(
            Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
        )
        weight_index = ((F.col("start") + row_num - 1) % len(weights)).cast("int")
        weight = F.get(constant(list(weights), "array<double>"), weight_index).alias(
            "weight"
        )
        return partitioned_df.join(F.broadcast(offsets_df), "part").select(
            *sources.columns, weight
        )

    return assign_weights


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = F.col("source_size") * max_epochs
    raw_target, num_uncapped = F.lit(0.0), None
    while True:
        below_cap = raw_target < cap
        totals = sources.agg(
            F.count_if(below_cap).alias("sources"),
            F.sum(F.when(below_cap, F.col("weight"))).alias("weight"),
            (
                F.sum("source_size") * share
                - F.sum(F.when(below_cap, 0).otherwise(cap))
            ).alias("words"),
        ).first()
        if not totals.weight or (
            num_uncapped is not None and totals.sources >= num_uncapped
        ):
            return sources.withColumn("target", F.least(raw_target, cap.cast("double")))
        raw_target = F.col("weight") * totals.words / totals.weight
        num_uncapped = totals.sources


def _cuts(doc_sizes: DataFrame, budgets: DataFrame, range_bits: int) -> DataFrame:
    """Return each source's cutoff hash, where its remaining budget ends, and the words to take."""

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        offset = F.sum("size").over(
            Window.partitionBy("key").orderBy(order_col)
        ) - F.col("size")
        return df.withColumn("rest", F.col("rest") - offset).where(
            "rest BETWEEN 1 AND size"
        )

    bucketed_df = doc_sizes.withColumn("range", hash_bucket("lot", range_bits))
    bucket_totals = bucketed_df.groupBy("key", "range").agg(F.sum("size").alias("size"))
    cutoff_buckets = find_cutoff(
        bucket_totals.join(budgets.select("key", "rest"), "key"), "range"
    )
    hash_totals = (
        bucketed_df.groupBy("key", "range", "lot")
        .agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
        .join(cutoff_buckets.drop("size"), ["key", "range"])
    )
    cutoff_hashes = find_cutoff(hash_totals, "lot")
    return cutoff_hashes.selectExpr(
        "key", "lot AS cut_lot", "rest DIV copies AS cut_words"
    )


def _sampling_key_columns(seed: int) -> list[Column]:
    """Return a non-null source join key (`key`) and the hash that orders its documents (`lot`)."""
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    return [key.alias("key"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `sources` has each source's size, weight, target, full epochs and cutoff."""

    sized: DataFrame
    sources: DataFrame
    seed: int

    def _with_passes(self, keyed_df: DataFrame) -> DataFrame:
        return with_group_stats(keyed_df, self.sources, ["key"]).withColumns(
            {
                "whole": F.expr("epochs + if(lot < cut_lot, 1, 0)"),
                "further_words": F.expr("if(lot = cut_lot, cut_words, 0)"),
            }
        )

    def shares(self) -> DataFrame:
        """Return `(doc_id, size, source_size, target, taken, source)` for each document."""
        sampled_words = F.expr("whole * size + further_words").alias("taken")
        plan_df = self._with_passes(self.sized)
        return plan_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def documents(self, docs: DataFrame, length_column: str = "n_chars") -> DataFrame:
        """Apply the plan to `docs`, returning one row per sampled copy with all input columns.

        If a budget ends mid-document, that copy is truncated after the last sampled word and its
        `length_column`, if present, is updated. Documents without words are dropped.
        """
        keyed_df = docs.where(F.col("text").rlike(_SOLID)).select(
            *_sampling_key_columns(self.seed), F.struct("*").alias("row")
        )
        words = F.split("row.text", f"(?<={_SOLID})(?={_SPACE})")
        prefix = F.array_join(F.slice(words, 1, F.col("further_words").cast("int")), "")
        truncated_row = F.col("row").withField("text", prefix)
        if length_column in docs.columns:
            length = F.length(prefix).cast(docs.schema[length_column].dataType)
            truncated_row = truncated_row.withField(length_column, length)
        passes = F.expr("posexplode(array_repeat(0, int(whole + sign(further_words))))")
        exploded_df = self._with_passes(keyed_df).select(
            "row", "whole", "further_words", passes
        )
        output_row = F.when(F.expr("pos < whole"), F.col("row")).otherwise(
            truncated_row
        )
        return exploded_df.select(output_row.alias("row")).select("row.*")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightingFn,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of `(doc_id, text, source)` rows totalling `share` times the corpus word count.

    Words are delimited by ASCII whitespace, and null text has none. A null source is treated as
    its own source. Each source contributes its target rounded to a whole word, for at most
    `max_epochs` epochs. Duplicate rows are all counted and sampled identically, so a budget that
    ends within a set of duplicates is missed by less than one word per copy.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(f"{_SOLID}+")), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", *_sampling_key_columns(seed), word_count.alias("size")
        )
    )
    source_totals = doc_sizes.groupBy("source", "key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n")
    )
    sources = materialize(weight_fn(source_totals))
    budget = "bigint(round(target))"
    budgets = _with_targets(sources, share, max_epochs).selectExpr(
        "*",
        f"{budget} DIV greatest(source_size, 1) AS epochs",
        f"{budget} % greatest(source_size, 1) AS rest",
    )
    max_doc_count = sources.agg(F.max("n")).first()[0] or 1
    cutoffs = _cuts(
        doc_sizes, budgets, range_bits=(max_doc_count.bit_length() + 1) // 2
    )
    return MixPlan(
        doc_sizes.drop("source"),
        materialize(budgets.join(cutoffs, "key", "left")),
        seed,
    )
