"""Document quality scoring with attention pooling over passages.

Each text is split into equal-length passages, which are represented by character, word and
repetition features. A gated attention network, trained on a bounded sample of labelled documents,
encodes the passages and scores their attention-weighted mean. A short low-quality span can
therefore determine the score of a long text. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitalrisk.llm import attention
from vitalrisk.llm.arrays import (
    to_list_array,
    code_points,
    lengths_to_offsets,
    parent_indices,
    split_words,
    sums,
)
from vitalrisk.llm.characters import CAPITAL, DIGIT, character_classes
from vitalrisk.llm.sampling import collect_texts, with_sampled_labels
from vitalrisk.llm.tasks import map_texts, broadcast_model, slice_batches

_CLASSES, _LENGTHS, _ENDINGS = CAPITAL + 1, 8, 41


@dataclass(frozen=True)
class QualitySettings:
    """Quality model settings. `max_labelled` and `max_bytes` limit the training sample size."""

    max_labelled: int = 5000
    max_bytes: int = 24 << 20
    passage_words: int = 64
    common_words: int = 64
    hidden: int = 16
    steps: int = 1200
    seed: int = 42


def _row_histograms(
    rows: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(rows * shape[1] + bins, minlength=shape[0] * shape[1]).reshape(
        shape
    )


def _passage_offsets(
    word_offsets: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return passage offsets into the word array, and text offsets into the passage array."""
    lengths = np.diff(word_offsets)
    passage_counts = np.maximum(-(-lengths // max_words), 1)
    bag_offsets = lengths_to_offsets(passage_counts)
    text_idx = parent_indices(passage_counts)
    position = np.arange(bag_offsets[-1]) - bag_offsets[text_idx]
    starts = (
        word_offsets[text_idx]
        + position * lengths[text_idx] // passage_counts[text_idx]
    )
    return np.append(starts, word_offsets[-1]), bag_offsets


@dataclass(frozen=True)
class PassageFeatures:
    """Extracts each passage's relative frequencies (0 to 1) of character and word categories."""

    common: pa.Array
    classes: np.ndarray
    passage_words: int

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one feature row per passage, and each text's offset into those rows.

        A text without words produces one empty passage.
        """
        words, word_offsets = split_words(texts)
        offsets, bag_offsets = _passage_offsets(word_offsets, self.passage_words)
        sizes = np.diff(offsets)
        encoded = words.dictionary_encode()
        passage_ids = parent_indices(sizes)
        word_ids = encoded.indices.to_numpy()

        chars, char_offsets = code_points(encoded.dictionary)
        lengths = np.diff(char_offsets)
        classes = self.classes[chars]
        last_idx = char_offsets[1:] - 1
        word_histograms = _row_histograms(
            parent_indices(lengths), classes, (len(lengths), _CLASSES)
        )
        class_counts = sums(
            word_histograms.astype(np.int32).take(word_ids, axis=0), offsets
        )

        symbol_bins = _CLASSES + chars[last_idx] % (_ENDINGS - _CLASSES)
        vocab_ids = pc.index_in(encoded.dictionary, self.common).fill_null(
            len(self.common)
        )
        word_features = [
            (np.minimum(lengths // 2, _LENGTHS - 1), _LENGTHS),
            (classes[char_offsets[:-1]], _CLASSES),
            (
                np.where(classes[last_idx] >= DIGIT, classes[last_idx], symbol_bins),
                _ENDINGS,
            ),
            (vocab_ids.to_numpy(), len(self.common) + 1),
        ]
        counts = [
            _row_histograms(passage_ids, bins[word_ids], (len(sizes), num_bins))
            for bins, num_bins in word_features
        ]

        # Count repetition within each passage: consecutive words, unigrams and bigrams.
        unigram_keys = passage_ids * len(lengths) + word_ids
        bigram_keys = (unigram_keys[1:] * len(lengths) + word_ids[:-1])[
            passage_ids[1:] == passage_ids[:-1]
        ]
        for keys, ngram_size in (
            (unigram_keys, 1),
            (np.sort(unigram_keys), 1),
            (np.sort(bigram_keys), 2),
        ):
            repeat_passage_ids = (
                keys[1:][keys[1:] == keys[:-1]] // max(len(lengths), 1) ** ngram_size
            )
            counts.append(np.bincount(repeat_passage_ids, minlength=len(sizes)))

        ratios = [
            class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
            np.column_stack(counts) / np.maximum(sizes, 1)[:, None],
            sizes[:, None] / self.passage_words,
        ]
        return np.hstack(ratios), bag_offsets


@dataclass(frozen=True)
class QualityModel:
    features: PassageFeatures
    mean: np.ndarray
    scale: np.ndarray
    weights: attention.Weights

    def score(self, texts: pa.Array) -> list:
        features, bag_offsets = self.features.of(texts)
        result = attention.forward(
            self.weights, (features - self.mean) / self.scale, bag_offsets
        )
        # Round because a matrix product's low-order bits depend on the row's position in its batch.
        return [
            result.probability.round(10),
            to_list_array(result.attention.astype("f4"), bag_offsets),
        ]


def _most_common_words(batches: Sequence[pa.RecordBatch], limit: int) -> pa.Array:
    batch_counts = [pc.value_counts(split_words(batch["text"])[0]) for batch in batches]
    table = pa.Table.from_struct_array(pa.chunked_array(batch_counts))
    totals = table.group_by("values").aggregate([("counts", "sum")])
    sort_keys = [("counts_sum", "descending"), ("values", "ascending")]
    return totals.take(pc.sort_indices(totals, sort_keys)[:limit])[
        "values"
    ].combine_chunks()


def fit_quality_model(sample: pa.Table, settings: QualitySettings) -> QualityModel:
    """Fit a model to `(text, label)` rows. If the sample is empty, the model always scores 0.5."""
    if not len(sample):
        baseline = fit_quality_model(pa.table({"text": [""], "label": [0.5]}), settings)
        baseline.weights["output"][:] = baseline.weights["output_bias"][:] = 0
        return baseline
    batches = list(slice_batches(sample.combine_chunks().to_batches(), "text"))
    common_words = _most_common_words(batches, settings.common_words)
    extractor = PassageFeatures(
        common_words, character_classes(), settings.passage_words
    )
    batch_features = [extractor.of(batch["text"]) for batch in batches]
    bag_offsets = lengths_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in batch_features])
    )
    features = np.vstack([rows for rows, _ in batch_features])
    # Add 0.1 so that features with low training variance don't dominate when they do vary.
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.1
    features -= mean
    features /= scale
    labels = sample["label"].to_numpy()
    weights = attention.fit(
        features, bag_offsets, labels, settings.hidden, settings.steps, settings.seed
    )
    return QualityModel(extractor, mean, scale, weights)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on `(doc_id, text)` and `(doc_id, quality)`, ignoring null labels and duplicates."""
    max_rows = settings.max_labelled
    labelled_df = with_sampled_labels(docs, labels, "quality", max_rows)
    return fit_quality_model(
        collect_texts(labelled_df, max_rows, max_rows, settings.max_bytes), settings
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` plus each text's `score` (0 to 1) and per-passage `attention` weights.

    Null or empty text is scored as a single empty passage.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    result_schema = "score double, attention array<float>"
    return map_texts(
        docs, lambda texts: get_model().score(texts), result_schema, keep_cols
    )
