"""Queries that run the corpus operators on a directory of tables. Each takes (spark, input_dir)."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.llm import (
    exact_dedup,
    extraction,
    language,
    mixing,
    neighbours,
    pieces,
    quality,
    simhash,
    token_store,
    toxicity,
)
from vitalrisk.llm.sampling import in_fold
from vitalrisk.runtime import new_scratch_path
from vitalrisk.sources.tables import table_path

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
# (number of folds, held-out fold) for each model.
LANGUAGE_FOLD = (3, 1)
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (5, 0)
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def _read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float, detail_col: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, detail_col
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is divisible by 100."""
    vectors = _read_table(spark, input_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where("vec_id % 100 = 0")
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with main-content markup."""
    pages = _read_table(spark, input_dir, "pages")
    texts = extraction.extract_text(pages, extraction.learn_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linked by Hamming distance <= 4."""
    groups = simhash.find_near_duplicates(_read_table(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stored_tokens(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a new store, and return each document's location and checksum."""
    store_path = store_dir or new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_token_store(
        _read_table(spark, input_dir, "documents"), store_path, tokenizer_file, END_ID
    )
    return token_store.read_documents(spark, store_path, "ids_crc32 bigint", zlib.crc32)


def exact_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to its canonical copy, matching on whitespace-normalised text."""
    groups = exact_dedup.find_exact_duplicates(
        _read_table(spark, input_dir, "documents")
    )
    return groups.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. A third is held out."""
    docs = _read_table(spark, input_dir, "documents")
    held_out = in_fold(*TOXICITY_FOLD)
    model = toxicity.train_toxicity_model(
        docs, _read_table(spark, input_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, TOXIC_FROM, "passages"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and passage attention weights. A fifth is held out."""
    docs = _read_table(spark, input_dir, "documents")
    held_out = in_fold(*QUALITY_FOLD)
    model = quality.train_quality_model(
        docs, _read_table(spark, input_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        quality.score_quality(docs, model), held_out, GOOD_FROM, "attention"
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's predicted language and rejection flag. A third is held out."""
    docs = _read_table(spark, input_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def sentence_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, and whether decoding them restores its text."""
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return pieces.encode_pieces(_read_table(spark, input_dir, "documents"), model_file)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sampled word count per document, with sources weighted 1, 2, 3 round-robin."""
    weight_fn = mixing.cyclic_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(
        _read_table(spark, input_dir, "documents"), weight_fn
    ).shares()
