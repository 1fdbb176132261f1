from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import read_stored_rows
from vitalrisk.llm import attention, quality, queries
from vitalrisk.runtime import create_local_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(5, 6, rng)
    batch = rng.normal(size=(9, 5)), np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss():
        probability = attention.forward(weights, *batch).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in attention.compute_gradients(weights, *batch, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            weights[name][index] -= 1e-7


def test_attention_locates_low_quality_passage_using_only_document_labels():
    rng = Random(8)

    def make_text(n_passages, spam_index):
        # The spam passage is synthetic test data.
        return " ".join(
            "BUY!!! " * 64 if i == spam_index else prose(rng, 64)
            for i in range(n_passages)
        )

    labels = [0, 1] * 60
    texts = [make_text(8, None if label else rng.randrange(8)) for label in labels]
    sample = pa.table({"text": texts, "label": labels})
    model = quality.fit_quality_model(sample, quality.QualitySettings())
    scores, weights = model.score(pa.array([make_text(20, 19), make_text(20, None)]))
    assert scores[0] < 0.3 and scores[1] > 0.9
    assert weights[0].as_py()[19] > 0.5 and sum(weights[1].as_py()) == pytest.approx(1)


def test_passages_are_evenly_sized_and_cover_every_word():
    offsets, bag_offsets = quality._passage_offsets(
        np.array([0, 0, 1, 65, 130, 130]), 64
    )
    assert np.diff(offsets).tolist() == [0, 1, 64, 32, 33, 0]
    assert bag_offsets.tolist() == [0, 1, 2, 3, 5, 6]


def test_classifies_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(medium_dir, "labels")
    }
    scored = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in pairs if label]) >= 0.97
    assert np.mean([predicted for label, predicted in pairs if not label]) <= 0.1


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    labels = [
        (1, 0),
        (2, None),
        (4, 0),
        (6, 0),
        (7, 1),
        (7, 1),
        (9, 5),
        (None, 1),
        (404, 1),
    ]
    model = quality.train_quality_model(
        docs, create_local_df(spark, labels, LABELS_SCHEMA)
    )
    scored = collect_by_doc_id(quality.score_quality(docs, model))
    assert scored[1][1:] == scored[2][1:] == scored[3][1:] and scored[1].attention == [
        1.0
    ]
    assert scored[4].score < 0.3 < scored[7].score == scored[8].score
    assert len(scored[5].attention) == 400_000 / 64
    assert quality.score_quality(documents(spark, []), model).isEmpty()


def test_scores_default_to_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:4])
    model = quality.train_quality_model(docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert [row.score for row in quality.score_quality(docs, model).collect()] == [
        0.5
    ] * 4
