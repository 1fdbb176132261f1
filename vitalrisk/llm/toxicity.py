"""Toxic passage detection using the maximal-scoring segments of a text's token log-odds.

1. Spark computes each token's document frequency in toxic and clean documents, and sums these
   counts by stem. Terms significantly associated with toxicity are scored by their log-odds under
   Dirichlet priors, and all other terms share one negative background score.
2. A linear scan finds every maximal segment, whose score does not depend on the surrounding text.
3. Segments also occur by chance in clean text. Their maximum score follows an extreme-value
   distribution (Karlin and Altschul, 1990). This null model is fitted on the clean documents and
   gives each segment a p-value adjusted for text length. The same insult is therefore less
   significant in a longer text.
4. Individually weak segments are jointly significant if the null model expects far fewer at that
   length. A document's evidence is the sum of -log p over its significant segments and any such
   excess, and logistic regression converts it to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vitalrisk.functions.values import quoted
from vitalrisk.llm import arrays
from vitalrisk.llm.characters import DIGIT, character_classes
from vitalrisk.llm.sampling import with_sampled_labels
from vitalrisk.llm.segments import find_maximal_segments
from vitalrisk.llm.skew import with_group_min
from vitalrisk.llm.tasks import map_texts, broadcast_model, slice_batches
from vitalrisk.runtime import materialize

_SEGMENT_TYPE = pa.struct(
    {"first_word": pa.int32(), "last_word": pa.int32(), "score": pa.float64()}
)
_SCAN_SCHEMA = "n_tokens bigint, segments array<struct<first_word: int, last_word: int, score: double>>"
_MIN_COUNT = 3
_JACCARD_THRESHOLD = 0.8
# Odd multipliers that each permute the shingle hashes: eight LSH bands of four MinHash values.
_MINHASH_BANDS = np.random.default_rng(0).integers(
    2**64, size=(8, 4, 1), dtype=np.uint64
) | np.uint64(1)
_COMPARISON_BATCH_SIZE = 64


@dataclass(frozen=True)
class ToxicitySettings:
    """Model settings. `max_labelled` caps the training documents and `max_terms` the model size."""

    max_labelled: int = 500_000
    max_terms: int = 200_000
    stem_letters: int = 5
    prior_documents: float = 1.0
    false_discovery_rate: float = 0.5
    significance: float = 0.05


class _TokenBatch:
    """The lower-case alphanumeric tokens of a batch of texts, as indices into `vocabulary`."""

    def __init__(self, texts: pa.Array, classes: np.ndarray):
        words, self.first_word = arrays.split_words(texts)
        encoded = words.dictionary_encode()
        lowered = pc.binary_join_element_wise(
            pc.utf8_lower(encoded.dictionary), "", "\n"
        )
        chars, _ = arrays.code_points(lowered)
        normalized = np.where((classes[chars] >= DIGIT) | (chars == 0x0A), chars, 0x20)
        data = np.frombuffer(
            normalized.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        lines = arrays.to_string_array(
            data, np.append(0, 1 + np.flatnonzero(data == 0x0A))
        )
        parts, part_offsets = arrays.split_words(lines)
        tokens = parts.dictionary_encode()
        tokens_per_word = arrays.to_list_array(tokens.indices, part_offsets).take(
            encoded.indices
        )
        self.vocabulary = tokens.dictionary
        self.places, self.word_offsets = arrays.unpack_list_array(tokens_per_word)
        self.offsets = self.word_offsets[self.first_word]

    def stems(self, length: int) -> pa.Array:
        """Return each token's prefix stem, the fallback for word forms unseen in training."""
        prefixes = pc.utf8_slice_codeunits(self.vocabulary, 0, length)
        return pc.binary_join_element_wise(prefixes, "", "-")


@dataclass(frozen=True)
class Lexicon:
    """Terms associated with toxicity, with their counts in `toxic` and `clean` documents."""

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float
    background: float
    classes: np.ndarray
    settings: ToxicitySettings

    def log_odds(
        self, term_ids: np.ndarray, held_out: np.ndarray | int = 0, label: int = 0
    ) -> np.ndarray:
        """Return the log-odds of `term_ids`, subtracting `held_out` counts from class `label`.

        The priors are proportional to each class's share of all text, so rare terms shrink to 0.
        """
        prior = self.settings.prior_documents
        share = self.toxic_share
        toxic = np.maximum(self.toxic[term_ids] - held_out * label, 0)
        clean = np.maximum(self.clean[term_ids] - held_out * (1 - label), 0)
        return np.log((toxic / share + prior) / (clean / (1 - share) + prior))

    def scan(self, texts: pa.Array, counted_as: int | None = None) -> list[pa.Array]:
        """Return the token count and maximal segments of each text.

        For training texts, pass their label as `counted_as`. Each text's own counts are then
        subtracted (leave-one-out), so it is scored like an unseen text.
        """
        tokens = _TokenBatch(texts, self.classes)
        exact_ids, stem_ids = (
            pc.index_in(forms, self.terms).fill_null(-1).to_numpy()
            for forms in (tokens.vocabulary, tokens.stems(self.settings.stem_letters))
        )
        term_ids = np.where(exact_ids >= 0, exact_ids, stem_ids)
        hits = np.flatnonzero((term_ids >= 0)[tokens.places])
        hit_offsets = np.searchsorted(hits, tokens.offsets)
        segments = [[] for _ in range(len(texts))]
        for doc_idx in np.flatnonzero(np.diff(hit_offsets)):
            positions = hits[hit_offsets[doc_idx] : hit_offsets[doc_idx + 1]]
            token_ids, inverse = np.unique(
                tokens.places[positions], return_inverse=True
            )
            if counted_as is None:
                scores = self.log_odds(term_ids[token_ids])
            else:
                _, stem_inverse, stem_counts = np.unique(
                    stem_ids[token_ids], return_inverse=True, return_counts=True
                )
                held_out = np.where(
                    exact_ids[token_ids] >= 0, 1, stem_counts[stem_inverse]
                )
                scores = self.log_odds(term_ids[token_ids], held_out, counted_as)
            word_indices = np.searchsorted(tokens.word_offsets, positions, "right") - 1
            relative = (
                positions - tokens.offsets[doc_idx],
                word_indices - tokens.first_word[doc_idx],
            )
            segments[doc_idx] = self._segments(scores[inverse], *relative)
        return [
            pa.array(np.diff(tokens.offsets)),
            pa.array(segments, pa.list_(_SEGMENT_TYPE)),
        ]

    def _segments(
        self, scores: np.ndarray, positions: np.ndarray, word_indices: np.ndarray
    ) -> list[tuple]:
        """Find a text's maximal segments. Tokens not at `positions` get the background score."""
        cumulative = (
            np.cumsum(scores) + (positions - np.arange(len(scores))) * self.background
        )
        positive_steps = (
            arr[scores > 0].tolist()
            for arr in (word_indices, cumulative - scores, cumulative)
        )
        return find_maximal_segments(zip(*positive_steps))


@dataclass(frozen=True)
class SegmentNullModel:
    """Null model for clean text: `rate` segments per token, with score `decay` above `floor`."""

    rate: float
    decay: float
    floor: float

    def _expected(self, score: Column) -> Column:
        """Return the expected number of segments reaching `score` in a clean text of `n_tokens`."""
        tail = F.exp(-self.decay * F.greatest(score - self.floor, F.lit(0.0)))
        return self.rate * F.col("n_tokens") * tail

    def p_value(self, segment: Column) -> Column:
        """Return the probability of a score at least this high in a clean text of `n_tokens`."""
        return F.greatest(-F.expm1(-self._expected(segment.score)), F.lit(1e-300))

    def _excess(self, significance: float) -> Column:
        """Return the -log p (`surprise`) and minimum score (`least`) of jointly significant segments.

        Under the null model, the number of segments above a score is Poisson. An upper bound on
        its tail is computed for the top k weak segments, and the most significant k is chosen.
        The result is null if no k is significant.
        """

        def score_top_k(score: Column, index: Column) -> Column:
            k = index + 1.0
            mean = F.least(self._expected(score), k)
            neg_log_pmf = mean - k + k * F.log(k / mean) + F.log(2 * np.pi * k) / 2
            neg_log_tail = neg_log_pmf + F.log1p(-mean / (k + 1))
            # Multiple testing correction: each k gets 1 / (k (k + 1)) of the significance level.
            return F.struct(
                (neg_log_tail - F.log(k * (k + 1))).alias("surprise"),
                score.alias("least"),
            )

        weak_segments = F.filter(
            "segments", lambda segment: self.p_value(segment) > significance
        )
        candidates = F.transform(
            F.sort_array(weak_segments.score, asc=False), score_top_k
        )
        return F.array_max(
            F.filter(candidates, lambda c: c.surprise >= -np.log(significance))
        )

    def evidence(self, significance: float) -> Column:
        """Return the total -log p of the individually and jointly significant segments.

        Falls back to the best segment's -log p if none are significant, or null if there are none.
        """
        neg_log_ps = F.transform(
            "segments", lambda segment: -F.log(self.p_value(segment))
        )
        significant = F.filter(
            neg_log_ps, lambda neg_log_p: neg_log_p >= -np.log(significance)
        )
        excess = F.coalesce(self._excess(significance).surprise, F.lit(0.0))
        total = F.aggregate(significant, excess, lambda acc, x: acc + x)
        return F.when(
            F.size("segments") > 0, F.greatest(total, F.array_max(neg_log_ps))
        )

    def passages(self, significance: float) -> Column:
        """Return the individually or jointly significant segments, each with its own `p_value`."""
        segments = F.transform(
            "segments", lambda s: s.withField("p_value", self.p_value(s))
        )

        def filter_significant(min_score: Column) -> Column:
            return F.filter(
                segments, lambda s: (s.p_value <= significance) | (s.score >= min_score)
            )

        # Wrap the excess in an array so it is evaluated once rather than once per segment.
        return F.transform(
            F.array(self._excess(significance).least), filter_significant
        )[0]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: SegmentNullModel
    slope: float
    intercept: float
    score_without_segments: float


def _hash_shingles(text: bytes) -> np.ndarray:
    """Hash each five-word shingle of a text. A shorter text forms a single shingle."""
    words = text.split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(5, len(words)))))
    )
    return np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64)


def _find_duplicate_candidates(docs: DataFrame) -> DataFrame:
    """Pair each `member` with the smallest one (`least`) sharing its label and a MinHash bucket."""

    def compute_buckets(text: bytes) -> list[int]:
        hashes = _hash_shingles(text)
        bands = (
            (band * hashes).min(axis=1, initial=2**64 - 1) for band in _MINHASH_BANDS
        )
        return [xxh3_64_intdigest(band.tobytes()) >> 1 for band in bands]

    def hash_batch(texts: pa.Array) -> list[list[list[int]]]:
        return [[compute_buckets(text) for text in texts.cast(pa.binary()).to_pylist()]]

    signatures = materialize(
        map_texts(docs, hash_batch, "buckets array<bigint>", ["member", "label"])
    )
    bucketed = signatures.select(
        "member", "label", F.explode("buckets").alias("bucket")
    )
    pairs = with_group_min(bucketed, ["label", "bucket"], "member")
    return pairs.where("member != least").select("member", "least").distinct()


def _find_verified_duplicates(docs: DataFrame) -> DataFrame:
    """Return the `member` keys of candidates confirmed by exact Jaccard similarity of shingles."""

    def verify_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("later")
        reference, *candidates = (
            np.unique(_hash_shingles(text.encode()))
            for text in group["text"].to_pylist()
        )
        n_shared = np.array(
            [len(np.intersect1d(reference, c, assume_unique=True)) for c in candidates]
        )
        n_union = len(reference) + np.array([len(c) for c in candidates]) - n_shared
        return (
            group.select(["member"])
            .slice(1)
            .filter(n_shared >= _JACCARD_THRESHOLD * n_union)
        )

    pairs = materialize(_find_duplicate_candidates(docs))
    # Salt to avoid skew: a heavily duplicated text is replicated to each block of its candidates.
    block_counts = pairs.groupBy("least").agg(
        F.ceil(F.count("*") / _COMPARISON_BATCH_SIZE).alias("blocks")
    )
    assignments = pairs.join(F.broadcast(block_counts), "least").selectExpr(
        "least",
        "pmod(xxhash64(member), blocks) AS block",
        "explode(array(least, member)) AS guest",
    )
    salted = docs.join(
        F.broadcast(assignments.distinct()), F.col("member") == F.col("guest")
    )
    texts = salted.selectExpr(
        "least", "block", "member", "member != least AS later", "text"
    )
    groups = texts.repartition("least", "block").distinct().groupBy("least", "block")
    return groups.applyInArrow(verify_group, pairs.select("member").schema)


def _deduplicate_labelled(labelled: DataFrame) -> DataFrame:
    """Drop near-duplicates of documents with the same label and a smaller id.

    Otherwise every word of a heavily duplicated toxic text would look toxic. The `weight` of the
    remaining rows sums to 1 per id.
    """
    keyed = labelled.withColumn(
        "member", F.struct("doc_id", F.xxhash64("text").alias("content"))
    )
    duplicates = F.broadcast(materialize(_find_verified_duplicates(keyed).distinct()))
    deduplicated = keyed.join(duplicates, "member", "left_anti").drop("member")
    weights = deduplicated.groupBy("doc_id").agg((1 / F.count("*")).alias("weight"))
    return deduplicated.join(F.broadcast(materialize(weights)), "doc_id")


def _count_terms(labelled: DataFrame, stem_letters: int) -> DataFrame:
    """Return weighted `(term, toxic, clean, documents)` counts for tokens and stems.

    Each distinct token in a document adds once to its own class count and once to its stem's.
    """
    get_classes = broadcast_model(labelled.sparkSession, character_classes())
    count_cols = ["toxic", "clean", "documents"]

    def deduplicate_pairs(
        doc_indices: np.ndarray, item_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(doc_indices << 32 | item_ids)
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 4 << 20):
            tokens = _TokenBatch(batch["text"], get_classes())
            doc_indices, token_ids = deduplicate_pairs(
                arrays.parent_indices(np.diff(tokens.offsets)), tokens.places
            )
            label, weight = batch["label"].to_numpy(), batch["weight"].to_numpy()
            for forms in (tokens.vocabulary, tokens.stems(stem_letters)):
                terms = forms.dictionary_encode()
                term_ids = terms.indices.to_numpy()[token_ids]
                counts = [
                    np.bincount(term_ids, (weight * mask)[doc_indices])
                    for mask in (label, 1 - label)
                ]
                pair_docs, pair_terms = deduplicate_pairs(doc_indices, term_ids)
                counts.append(np.bincount(pair_terms, weight[pair_docs]))
                columns = [pa.array(column, pa.float64()) for column in counts]
                yield pa.record_batch(
                    [terms.dictionary, *columns], ["term", *count_cols]
                )

    schema = "term string, toxic double, clean double, documents double"
    partial_counts = labelled.mapInArrow(count_partition, schema)
    return partial_counts.groupBy("term").agg(
        *[F.rint(F.sum(name)).alias(name) for name in count_cols]
    )


def _learn_lexicon(labelled: DataFrame, settings: ToxicitySettings) -> Lexicon:
    """Select terms by applying Benjamini-Hochberg to likelihood-ratio bounds on their p-values."""
    counts = _count_terms(labelled, settings.stem_letters)
    candidates = materialize(
        counts.where(f"documents > 1 AND toxic + clean >= {_MIN_COUNT}")
    )
    n_tests, *totals = candidates.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    toxic_total, clean_total = ((total or 0) + 1 for total in totals)
    share = toxic_total / (toxic_total + clean_total)

    def llr_term(name: str, expected: float) -> Column:
        return F.expr(
            f"if({name} = 0, 0, {name} * ln({name} / (toxic + clean) / {expected}D))"
        )

    overrepresented = candidates.where(F.expr("toxic / (toxic + clean)") > share)
    scored = overrepresented.withColumn(
        "surprise", llr_term("toxic", share) + llr_term("clean", 1 - share)
    )
    top_terms = (
        scored.orderBy(F.desc("surprise"), "term").limit(settings.max_terms).toArrow()
    )
    thresholds = (
        settings.false_discovery_rate
        * np.arange(1, len(top_terms) + 1)
        / max(n_tests, 1)
    )
    passing = np.flatnonzero(np.exp(-top_terms["surprise"].to_numpy()) <= thresholds)
    top_terms = top_terms.slice(0, passing.max(initial=-1) + 1)
    toxic = top_terms["toxic"].to_numpy()
    clean = top_terms["clean"].to_numpy()
    # A term that is more often clean than toxic indicates a topic or a language, not an insult.
    is_mostly_toxic = toxic > clean
    toxic = toxic[is_mostly_toxic]
    clean = clean[is_mostly_toxic]
    background = np.log1p(-toxic.sum() / toxic_total) - np.log1p(
        -clean.sum() / clean_total
    )
    terms = top_terms["term"].combine_chunks().filter(is_mostly_toxic)
    return Lexicon(
        terms, toxic, clean, share, background, character_classes(), settings
    )


def _scan_leave_one_out(labelled: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Scan each training document with its own counts excluded from the lexicon."""
    get_lexicon = broadcast_model(labelled.sparkSession, lexicon)
    output_cols = ["doc_id", "label", "n_tokens", "segments"]

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for label in (0, 1):
                rows = batch.filter(pc.equal(batch["label"], label))
                results = get_lexicon().scan(rows["text"], counted_as=label)
                yield pa.record_batch(
                    [rows["doc_id"], rows["label"], *results], output_cols
                )

    docs = labelled.select(F.col("doc_id").cast("bigint"), "label", "text")
    return docs.mapInArrow(
        scan_partition, f"doc_id bigint, label int, {_SCAN_SCHEMA}"
    ).distinct()


def _fit_null_model(clean_docs: DataFrame) -> SegmentNullModel:
    """Fit by maximum likelihood, adding a pseudo-segment of unit excess in case there are none."""
    n_tokens, n_segments, total_score, floor = clean_docs.selectExpr(
        "coalesce(sum(n_tokens), 0)",
        "coalesce(sum(size(segments)), 0)",
        "coalesce(sum(bigint(1e6 * aggregate(segments.score, 0D, (a, b) -> a + b))) / 1e6, 0)",
        "coalesce(min(array_min(segments.score)), 0)",
    ).first()
    decay = (n_segments + 1) / (max(total_score - n_segments * floor, 0) + 1)
    return SegmentNullModel((n_segments + 1) / (n_tokens + 1), decay, floor)


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Fit slope and intercept by Newton's method. `ridge` keeps them finite on separable data."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + ridge * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (y - probs) - ridge * weights)
    return weights


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on `(doc_id, text)` and `(doc_id, toxic)`, ignoring null labels and duplicates."""
    sample = with_sampled_labels(docs, labels, "toxic", settings.max_labelled)
    labelled = _deduplicate_labelled(materialize(sample))
    lexicon = _learn_lexicon(labelled, settings)
    scanned = materialize(_scan_leave_one_out(labelled, lexicon))
    null_model = _fit_null_model(scanned.where("label = 0"))
    log_evidence = F.max(F.log1p(null_model.evidence(settings.significance))).alias("x")
    doc_evidence = (
        scanned.groupBy("doc_id", "label").agg(log_evidence).toArrow().sort_by("doc_id")
    )
    x = doc_evidence["x"].to_numpy()
    y = doc_evidence["label"].to_numpy()
    no_segments = np.isnan(x)
    slope, intercept = _fit_logistic(x[~no_segments], y[~no_segments]).tolist()
    base_rate = float((y[no_segments].sum() + 0.5) / (no_segments.sum() + 1))
    return ToxicityModel(lexicon, null_model, slope, intercept, base_rate)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns with each text's `score` from 0 to 1 and significant `passages`.

    Each passage has zero-based first and last word indices, its log-odds and its own p-value, which
    exceeds the significance level if the passage is only jointly significant. A text without
    segments, such as a null or empty one, gets the toxicity rate of such texts in training. This is
    also the minimum score, and is 0.5 if there were no labels. The two output columns replace any
    `keep` columns of the same name; the rest pass through unchanged.
    """
    get_lexicon = broadcast_model(docs.sparkSession, model.lexicon)
    passthrough_cols = [
        name for name in keep if name.lower() not in ("score", "passages")
    ]
    aliases = {f"_{i}": name for i, name in enumerate(passthrough_cols)}
    source = docs.select(
        "text", *(F.col(quoted(name)).alias(alias) for alias, name in aliases.items())
    )
    scanned = map_texts(
        source, lambda texts: get_lexicon().scan(texts), _SCAN_SCHEMA, list(aliases)
    )
    significance = model.lexicon.settings.significance
    logit = model.slope * F.log1p(model.chance.evidence(significance)) + model.intercept
    score = F.greatest(1 / (1 + F.exp(-logit)), F.lit(model.score_without_segments))
    scored = scanned.withColumns(
        {"score": score, "passages": model.chance.passages(significance)}
    )
    restored_cols = (F.col(alias).alias(name) for alias, name in aliases.items())
    return scored.select(*restored_cols, "score", "passages")
