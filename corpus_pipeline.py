"""Filter, deduplicate, mix and tokenize raw documents into a training corpus.

Each stage takes `(spark, docs, sf_dir)`. All but the last preserve the document schema.
`run` checkpoints each stage's output to shared storage, where the next stage reads it, so an
executor failure recomputes only part of one stage, and a restarted job repeats at most one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from vitalrisk.llm import exact_dedup, language, mixing, pieces, simhash
from vitalrisk.llm.queries import (
    LANGUAGE_FOLD,
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    tokenizer_path,
)
from vitalrisk.llm.sampling import in_fold
from vitalrisk.llm.stages import run_stages
from vitalrisk.runtime import build_session
from vitalrisk.sources.outputs import output_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labelled in the corpus."""
    model = language.train_language_model(docs.where(~in_fold(*LANGUAGE_FOLD)))
    return language.drop_unidentified_languages(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping a single row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster (4-word shingles, Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words and drop empty texts."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS)).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with a round-trip check. Null text yields no tokens."""
    return pieces.encode_pieces(
        docs, tokenizer_path(PIECE_MODEL), ["doc_id", "lang", "source"]
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, skipping those checkpointed in `output_dir` for this input."""
    return run_stages(STAGES, sf_dir, output_folder(spark, output_dir, "corpus"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="the folder for the stages' tables; reuse it to resume"
    )
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.input_dir, args.output_dir).show(truncate=60)


if __name__ == "__main__":
    main()
