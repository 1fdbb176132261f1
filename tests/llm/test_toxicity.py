from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import read_stored_rows
from vitalrisk.llm import queries, toxicity
from vitalrisk.llm.segments import find_best_segment, find_maximal_segments
from vitalrisk.runtime import create_local_df

# Made-up placeholder words used instead of real insults.
INSULTS = ["grobnak", "zlurpish", "fnordle"]
LABELS_SCHEMA = "doc_id bigint, toxic int"
SCORES = st.lists(st.integers(-5, 5), max_size=30)


def reference_segments(scores, start=0):
    """Find maximal segments: pick the max-sum span (shortest on ties) and recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (start + a, start + b - 1, sum(scores[a:b]))
    return [
        *reference_segments(scores[:a], start),
        best,
        *reference_segments(scores[b:], start + b),
    ]


@given(SCORES)
def test_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == reference_segments(scores)


@given(SCORES)
def test_best_segment_has_maximum_sum(scores):
    start, end = find_best_segment(scores)
    assert sum(scores[start:end]) == max(
        (s for *_, s in reference_segments(scores)), default=0
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(7)
    rows = [(i, prose(rng, 80), 0) for i in range(100, 500)]
    for i in range(500, 560):
        insult = " ".join(rng.sample(INSULTS, 2))
        rows.append((i, f"{prose(rng, 40)} {insult} {prose(rng, 40)}", 1))
    duplicated_text = f"{prose(rng, 300)} harmless grobnak"
    rows += [(i, f"{duplicated_text} {i % 2}", 1) for i in range(600, 800)]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, [row[:2] for row in rows]), True
    )
    labels = [(i, label) for i, _, label in rows] + [
        (1, 0),
        (2, None),
        (7, 0),
        (7, 0),
        (None, 1),
    ]
    return toxicity.train_toxicity_model(
        docs, create_local_df(spark, labels, LABELS_SCHEMA)
    )


def test_lexicon_contains_insults_and_excludes_terms_inflated_by_duplicates(model):
    assert set(model.lexicon.terms.to_pylist()) == {
        *INSULTS,
        "grobn-",
        "zlurp-",
        "fnord-",
    }
    assert model.lexicon.background < 0 < model.lexicon.log_odds(np.arange(6)).min()


def test_only_near_duplicates_are_excluded_from_training(spark):
    rng = Random(8)
    shared_passage = prose(rng, 120)
    duplicated_text = prose(rng, 60)
    rows = [(i, f"{shared_passage} {prose(rng, 25)}", 1) for i in range(40)]
    rows += [(i, f"{shared_passage} {duplicated_text} {i}", 1) for i in range(100, 300)]
    rows += [(300, f"{shared_passage} {duplicated_text}", 0), rows[0]]
    labelled_df = create_local_df(
        spark, rows, "doc_id bigint, text string, label int"
    ).repartition(3)
    deduped = sorted(
        toxicity._deduplicate_labelled(labelled_df).select("doc_id", "weight").collect()
    )
    assert deduped == [(0, 0.5), (0, 0.5), *((i, 1) for i in [*range(1, 40), 100, 300])]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    words = LONG_TEXT.split()[:20_000]
    words[100:103] = ["GROBNAK!", "ka", "“zlurpish”,fnordle"]
    words[-2:] = ["fnordles", "grobnaks"]
    rows = [(1, " ".join(words)), (2, "harmless kalo"), (3, "you grobnak fnordle")]
    scored = collect_by_doc_id(
        toxicity.score_toxicity(documents(spark, rows), model), rows
    )
    assert [passage[:2] for passage in scored[1].passages] == [
        (100, 102),
        (19_998, 19_999),
    ]
    assert all(0 < passage.p_value < 0.05 for passage in scored[1].passages)
    assert scored[2].score < 0.1 and min(scored[1].score, scored[3].score) >= 0.7


@pytest.fixture(scope="module")
def lenient_model(spark):
    """Train with insults in some clean texts, so a single insult in a long text may be noise."""
    rng = Random(11)
    clean_suffixes = [*INSULTS * 3, *[""] * 391]
    toxic_suffixes = [" ".join(rng.sample(INSULTS, 2)) for _ in range(60)]
    texts = [f"{prose(rng, 400)} {suffix}" for suffix in clean_suffixes]
    texts += [f"{prose(rng, 80)} {suffix}" for suffix in toxic_suffixes]
    labels = create_local_df(
        spark,
        [(i, int(i >= len(clean_suffixes))) for i in range(len(texts))],
        LABELS_SCHEMA,
    )
    return toxicity.train_toxicity_model(documents(spark, enumerate(texts)), labels)


@pytest.mark.parametrize("length", [8000, 20_000, 100_000])
def test_combines_evidence_from_scattered_insults_in_long_text(
    spark, lenient_model, length
):
    words = LONG_TEXT.split()[:length]
    positions = range(200, length, 400)
    for pos in positions:
        words[pos] = INSULTS[pos % 3]
    scored = toxicity.score_toxicity(
        documents(spark, [(1, " ".join(words))]), lenient_model
    ).first()
    assert scored.score >= 0.7
    assert [passage[:2] for passage in scored.passages] == [
        (pos, pos) for pos in positions
    ]


def test_false_positive_rate_on_long_texts_matches_significance_level(spark):
    rng = np.random.default_rng(2)
    null_model = toxicity.SegmentNullModel(0.001, 0.5, 3.0)
    sampled_scores = [3 + rng.exponential(2, rng.poisson(50)) for _ in range(1000)]
    rows = [
        (50_000, [{"score": score} for score in scores]) for scores in sampled_scores
    ]
    clean_df = create_local_df(
        spark, rows, "n_tokens bigint, segments array<struct<score: double>>"
    )
    n_significant = clean_df.where(null_model.evidence(0.05) >= -np.log(0.05)).count()
    assert n_significant / len(rows) == pytest.approx(0.05, abs=0.02)


def test_recovers_null_model_parameters_from_clean_segments(spark):
    rng = np.random.default_rng(1)
    sampled_scores = [3 + rng.exponential(2, rng.poisson(0.5)) for _ in range(4000)]
    rows = [(500, [{"score": score} for score in scores]) for scores in sampled_scores]
    clean_df = create_local_df(
        spark, rows, "n_tokens bigint, segments array<struct<score: double>>"
    )
    null_model = toxicity._fit_null_model(clean_df)
    assert (null_model.rate, null_model.decay, null_model.floor) == pytest.approx(
        (0.001, 0.5, 3), rel=0.07
    )
    n_significant = clean_df.where(null_model.evidence(0.05) >= -np.log(0.05)).count()
    assert n_significant / len(rows) == pytest.approx(0.05, abs=0.015)


def test_classifies_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(medium_dir, "labels")
    }
    scored = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in pairs if label]) >= 0.8
    assert np.mean([predicted for label, predicted in pairs if not label]) <= 0.02


def test_handles_edge_case_rows(spark, model):
    scored = collect_by_doc_id(
        toxicity.score_toxicity(make_edge_case_documents(spark), model)
    )
    assert all(row.score < 0.01 and row.passages == [] for row in scored.values())
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


def test_passthrough_columns_are_unchanged_except_score(spark, model):
    docs = make_edge_case_documents(spark).where("doc_id = 8")
    scored = toxicity.score_toxicity(docs, model, keep=docs.columns).first()
    assert scored.asDict() == docs.first().asDict() | {
        "score": scored.score,
        "passages": [],
    }
    assert toxicity.score_toxicity(docs, model, keep=[]).collect() == [
        (scored.score, [])
    ]


def test_scores_default_to_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:4])
    model = toxicity.train_toxicity_model(
        docs, create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert [row.score for row in toxicity.score_toxicity(docs, model).collect()] == [
        0.5
    ] * 4
