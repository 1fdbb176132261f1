"""Language identification using averaged, hashed subword embeddings and a linear softmax.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). The model is
trained on a bounded sample and then scores each full text in a single pass, without a shuffle.

Rejection is calibrated on a holdout set. Length-dependent temperature scaling makes each score the
probability that the prediction is correct. The holdout set also gives each language's subword
coverage (the fraction of subwords seen in training), which is used to detect unknown languages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrisk.llm.arrays import (
    code_points,
    lengths_to_offsets,
    parent_indices,
    ranges,
    split_words,
    sums,
)
from vitalrisk.llm.characters import LETTER, MARK, character_classes
from vitalrisk.llm.sampling import collect_texts
from vitalrisk.llm.tasks import map_texts, broadcast_model, sanitise_text

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TRAINING_WORDS = 16
_CALIBRATION_WORDS = 48
_CALIBRATION_SNIPPETS = 3000


@dataclass(frozen=True)
class LanguageSettings:
    """Training and prediction settings. The first three fields limit the training sample size.

    By default, a text is rejected if its top language has a probability below 0.5. This threshold
    retains texts that contain long quotations in another known language.
    """

    texts_per_language: int = 1000
    max_texts: int = 50_000
    max_bytes: int = 16 << 20
    bucket_bits: int = 19
    dimensions: int = 16
    steps_per_language: int = 200
    batch_size: int = 64
    learning_rate: float = 1.0
    min_confidence: float = 0.5
    seed: int = 42


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class LanguageModel:
    """A linear language classifier over hashed subword embeddings.

    Each row of `table` holds a bucket's embedding, a seen-in-training flag and a constant 1, so
    summing a text's rows also counts its seen and total subwords. Row 0 is all-zero padding.
    """

    def __init__(
        self, languages: Sequence[str], classes: np.ndarray, settings: LanguageSettings
    ):
        self.languages = list(languages)
        self.classes = classes
        self.settings = settings
        embedding_dim = min(settings.dimensions, len(languages))
        self.table = np.zeros(
            (2**settings.bucket_bits + 1, embedding_dim + 2), np.float32
        )
        self.table[1:, -1] = 1
        weights = np.random.default_rng(settings.seed).normal(
            size=(len(languages), embedding_dim)
        )
        self.output = 3 * np.linalg.qr(weights).Q.T
        self.sharpness = 1.0
        self.growth = 0.0
        self.ample_subwords = 1.0
        self.min_familiar = np.zeros(len(languages))

    def _subwords(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return subword hash buckets indexed by length and start, a letter mask and word offsets.

        Non-letters map to a boundary symbol, which may appear only at a subword's start or end.
        """
        text, offsets = code_points(
            pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
        )
        classes = self.classes[text]
        masked_text = np.pad(
            np.where(classes >= MARK, text, 0), (0, MAX_SUBWORD_LENGTH)
        )
        buckets = np.zeros((MAX_SUBWORD_LENGTH, len(text)), np.int32)
        hashes = np.ones(len(text), np.uint32)
        within_word = np.ones(len(text), bool)
        has_letter = np.zeros(len(text), bool)
        for shift in range(MAX_SUBWORD_LENGTH):
            chars = masked_text[shift : shift + len(text)]
            hashes = ((hashes ^ (hashes >> 15)) + chars) * _HASH_MULTIPLIER
            has_letter |= chars > 0
            bucket = 1 + (hashes >> (32 - self.settings.bucket_bits))
            buckets[shift] = bucket * (within_word & has_letter)
            if shift:
                within_word &= chars > 0
        return buckets, classes >= LETTER, offsets

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        return sum(self.table.take(bucket_ids, axis=0) for bucket_ids in buckets)

    def _averages(self, words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the logits, subword coverage and weighted subword count of each text.

        Words are weighted by the square root of their term frequency. Repeats add little evidence,
        and a frequently repeated phrase would otherwise dominate the rest of the text.
        """
        encoded = words.dictionary_encode()
        buckets, is_letter, word_offsets = self._subwords(encoded.dictionary)
        word_vectors = sums(self._rows(buckets), word_offsets)
        word_vectors[sums(is_letter.astype(np.int32), word_offsets) == 0] = 0
        text_word_keys = (
            parent_indices(np.diff(offsets)) << 32 | encoded.indices.to_numpy()
        )
        unique_keys, term_freqs = np.unique(text_word_keys, return_counts=True)
        text_idx, word_idx = np.divmod(unique_keys, 1 << 32)
        weighted = word_vectors.take(word_idx, axis=0) * np.sqrt(term_freqs)[:, None]
        totals = sums(weighted, np.searchsorted(text_idx, np.arange(len(offsets))))
        means = totals / np.maximum(totals[:, -1:], 1)
        logits = (means[:, :-2, None] * self.output).sum(axis=1)
        return logits, means[:, -2], totals[:, -1]

    def learn(
        self, words: pa.Array, offsets: np.ndarray, labels: np.ndarray, lr: float
    ) -> None:
        """Run one SGD step on the cross-entropy loss of a batch of snippets."""
        buckets, _, word_offsets = self._subwords(words)
        totals = sums(self._rows(buckets), word_offsets[offsets])
        counts = np.maximum(totals[:, -1:], 1)
        hidden = totals[:, :-2] / counts
        error = _softmax(hidden @ self.output)
        error[np.arange(len(labels)), labels] -= 1
        update = (-lr * error @ self.output.T / counts).astype(np.float32)
        self.output -= lr * hidden.T @ error / len(labels)
        active_buckets = buckets[buckets > 0]
        snippet_idx = parent_indices(np.diff(word_offsets[offsets]))[
            np.nonzero(buckets)[1]
        ]
        for dimension in range(update.shape[1]):
            np.add.at(
                self.table[:, dimension], active_buckets, update[snippet_idx, dimension]
            )
        self.table[active_buckets, -2] = 1

    def calibrate(
        self, words: pa.Array, offsets: np.ndarray, labels: np.ndarray
    ) -> None:
        """Fit the temperature and per-language minimum subword coverage on holdout snippets."""
        logits, coverage, counts = self._averages(words, offsets)
        valid = np.flatnonzero(counts)
        if not valid.size:
            return

        def loss(params: tuple[float, float]) -> float:
            probs = _softmax(logits * params[0] * counts[:, None] ** params[1])
            return -np.log(probs[valid, labels[valid]] + 1e-4).mean()

        param_grid = product(np.geomspace(0.05, 4, 20), np.linspace(0, 1, 6))
        self.sharpness, self.growth = min(param_grid, key=loss)
        self.ample_subwords = np.quantile(counts[valid], 0.95)
        for label in np.unique(labels[valid]):
            self.min_familiar[label] = (
                np.median(coverage[valid][labels[valid] == label]) / 2
            )

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted language, calibrated probability and rejection flag per text."""
        logits, coverage, counts = self._averages(*split_words(texts))
        if not self.languages:
            return [
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                counts == 0,
            ]
        scale = self.sharpness * np.minimum(counts, self.ample_subwords) ** self.growth
        probs = _softmax(logits * scale[:, None])
        best = probs.argmax(axis=1)
        predictions = np.array(self.languages, object)[best]
        score = np.where(counts > 0, probs.max(axis=1), 0.0)
        rejected = (score < self.settings.min_confidence) | (
            coverage < self.min_familiar[best]
        )
        return [
            np.where(counts > 0, predictions, UNDETERMINED),
            score,
            rejected | (counts == 0),
        ]


def fit_language_model(sample: pa.Table, settings: LanguageSettings) -> LanguageModel:
    """Fit a model on random snippets of `(text, label)` rows. Short snippets are hard examples."""
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    model = LanguageModel(languages, character_classes(), settings)
    if not len(sample):
        return model
    words, offsets = split_words(sample["text"].combine_chunks())
    rng = np.random.default_rng(settings.seed)

    def sample_snippets(candidate_idx: np.ndarray, count: int, max_words: int) -> tuple:
        text_idx = rng.choice(candidate_idx, count)
        text_lengths = offsets[text_idx + 1] - offsets[text_idx]
        lengths = np.minimum(
            ((max_words + 1) ** rng.random(count)).astype(int), text_lengths
        )
        starts = offsets[text_idx] + rng.integers(text_lengths - lengths + 1)
        return (
            words.take(ranges(starts, lengths)),
            lengths_to_offsets(lengths),
            labels[text_idx],
        )

    holdout_idx = np.concatenate(
        [np.flatnonzero(labels == k)[4::5] for k in range(len(languages))]
    )
    train_idx = np.setdiff1d(np.arange(len(sample)), holdout_idx)
    steps = settings.steps_per_language * len(languages)
    for lr in np.linspace(settings.learning_rate, 0, steps, endpoint=False):
        model.learn(
            *sample_snippets(train_idx, settings.batch_size, _TRAINING_WORDS), lr
        )
    if holdout_idx.size:
        model.calibrate(
            *sample_snippets(holdout_idx, _CALIBRATION_SNIPPETS, _CALIBRATION_WORDS)
        )
    return model


def train_language_model(
    docs_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on `(doc_id, text, lang)` rows with a non-null language and at least one letter."""
    label = F.col("lang").cast("string").alias("label")
    labelled_df = docs_df.where("lang IS NOT NULL").select(
        "doc_id", sanitise_text().alias("text"), label
    )
    sample_limits = settings.texts_per_language, settings.max_texts, settings.max_bytes
    sample = collect_texts(labelled_df, *sample_limits)
    has_letter = pc.match_substring_regex(sample["text"], r"\pL")
    return fit_language_model(sample.filter(has_letter), settings)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` plus `lang_pred`, `score` and `rejected` for each document.

    Texts that are null or have no letters are labelled `und`, scored 0 and rejected. All others get
    their most probable language, even if rejected, with ties broken by language order. A model
    trained on no data labels every text `und` and rejects only those without letters.
    """
    get_model = broadcast_model(docs_df.sparkSession, model)
    output_schema = "lang_pred string, score double, rejected boolean"
    return map_texts(
        docs_df, lambda texts: get_model().predict(texts), output_schema, keep_cols
    )


def drop_unidentified_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop documents whose language prediction is rejected, preserving all input columns."""
    packed_df = docs_df.select("text", F.struct("*").alias("row"))
    return (
        identify_languages(packed_df, model, ["row"])
        .where("NOT rejected")
        .select("row.*")
    )
