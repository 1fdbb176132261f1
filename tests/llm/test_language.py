import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import read_stored_rows
from vitalrisk.llm import language, queries
from vitalrisk.llm.sampling import collect_texts

RNG = Random(6)
ROWS = [(i, prose(RNG, 40, lang), lang) for i, lang in enumerate([*SYLLABLES] * 30)]


def fitted(texts, labels, **options):
    sample = pa.table({"text": texts, "label": labels})
    return language.fit_language_model(sample, language.LanguageSettings(**options))


@pytest.fixture(scope="module")
def model():
    return fitted([row[1] for row in ROWS], [row[2] for row in ROWS])


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(medium_dir, "documents")
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.01


def test_rejects_unseen_languages(model):
    predicted, _, rejected = model.predict(
        pa.array(["これは 日本語 です " * 50, "wyxq jfdw qxyj"])
    )
    assert rejected.all() and set(predicted) <= set(SYLLABLES)


def test_accepts_known_language_with_large_character_set():
    def make_cjk_text():
        return "".join(chr(0x4E00 + RNG.randrange(500)) for _ in range(200))

    texts = [*(row[1] for row in ROWS), *(make_cjk_text() for _ in range(20))]
    mixed_script_model = fitted(texts, [row[2] for row in ROWS] + ["zz"] * 20)
    predicted, _, rejected = mixed_script_model.predict(
        pa.array([make_cjk_text() for _ in range(20)])
    )
    assert set(predicted) == {"zz"} and not rejected.any()


def test_prediction_considers_end_of_long_text(model):
    text = prose(RNG, 3000, "aa") + " " + prose(RNG, 30_000, "bb")
    assert model.predict(pa.array([text]))[0].tolist() == ["bb"]


@pytest.mark.parametrize("phrase", [" wyxq jfdw", " zu ach"])
def test_repeated_phrase_does_not_dominate_prediction(model, phrase):
    predicted, _, rejected = model.predict(
        pa.array([prose(Random(1), 200) + phrase * 1000])
    )
    assert (predicted.tolist(), rejected.tolist()) == (["aa"], [False])


def test_confidence_scores_are_calibrated():
    def make_text(lang, n_words):
        weights = [6, 5, 4, 3] if lang == "x" else [3, 4, 5, 6]
        return " ".join(RNG.choices(["ka", "lo", "mi", "ne"], weights, k=n_words))

    labels = ["x", "y"] * 1500
    similar_lang_model = fitted(
        [make_text(lang, 60) for lang in labels[:600]], labels[:600], min_confidence=0.6
    )
    texts = pa.array([make_text(lang, RNG.randint(1, 30)) for lang in labels])
    predicted, score, rejected = similar_lang_model.predict(texts)
    is_correct = predicted == np.array(labels)
    for mask in (rejected, ~rejected):
        assert is_correct[mask].mean() == pytest.approx(score[mask].mean(), abs=0.06)
    assert is_correct[rejected].mean() < 0.62 < is_correct[~rejected].mean()


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    rows = [(i, f"text {i}", "rare" if i < 2 else "common") for i in range(200)]
    rows += [(999, "x" * 500, "rare"), *rows[:50]]
    dfs = [documents(spark, rows, 1), documents(spark, rows[::-1], 5)]
    labelled_dfs = (df.selectExpr("doc_id", "text", "lang AS label") for df in dfs)
    first, second = (collect_texts(df, 50, 20, 100) for df in labelled_dfs)
    texts = first["text"].to_pylist()
    assert first == second and len(set(texts)) == len(texts)
    assert 90 < sum(map(len, texts)) <= 100 and {"text 0", "text 1"} <= set(texts)


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    actual = collect_by_doc_id(language.identify_languages(docs, model))
    assert [actual[i][1:] for i in (1, 2, 3, 4)] == [("und", 0.0, True)] * 4
    assert [actual[i].lang_pred for i in (5, 6, 7, 9, None)] == [
        "aa",
        "aa",
        "aa",
        "bb",
        "bb",
    ]
    assert actual[7].score == actual[8].score
    filtered_df = language.drop_unidentified_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        i for i in actual if not actual[i].rejected
    }


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "ka", "aa"), (2, "lo")], "aa")]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    model = language.train_language_model(documents(spark, rows))
    predicted, _, rejected = model.predict(pa.array(["ka", "7"]))
    assert (predicted.tolist(), rejected.tolist()) == ([expected, "und"], [False, True])
    assert language.identify_languages(documents(spark, []), model).isEmpty()
