import base64
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
)
from tests.support import read_stored_rows
from vitalrisk.llm import lattice, queries
from vitalrisk.llm.arrays import code_points
from vitalrisk.llm.pieces import PieceModel, decode_pieces, encode_pieces

MODEL_FILE = queries.tokenizer_path(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_FILE)
TEXT_UNITS = st.sampled_from([*" -=*\n\r.aé▁語🙂\x00", "the", "in"])
REPEATED_UNITS = st.builds(str.__mul__, TEXT_UNITS, st.integers(1, 40))


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL_FILE)


@given(st.text("ab\x00語", min_size=1) | st.text(min_size=1), st.integers(1, 40))
def test_suffix_array_is_sorted_to_requested_depth(text, depth):
    suffix_starts = lattice.suffix_array(code_points(pa.array([text]))[0], depth)
    assert sorted(suffix_starts) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_starts]
    assert prefixes == sorted(prefixes)


def test_binary_search_finds_all_piece_occurrences(model):
    text = " the theory of   thermal--- 日本語 internationalisation"
    vocab = dict(zip(model.merges.lowest.tolist(), model.merges.ids.tolist()))
    spans = [
        (start, text[start:end])
        for start in range(len(text))
        for end in range(start + 1, len(text) + 1)
    ]
    edges = lattice.find_edges(code_points(pa.array([text]))[0], model.merges)
    assert sorted(zip(*edges)) == sorted(
        (start, vocab[substring]) for start, substring in spans if substring in vocab
    )


@settings(max_examples=60)
@given(
    st.lists(st.lists(REPEATED_UNITS).map("".join) | st.text(), min_size=1, max_size=40)
)
def test_encode_matches_sentencepiece(model, texts):
    assert model.encode(pa.array(texts)).to_pylist() == REFERENCE_PROCESSOR.encode(
        texts
    )


def test_encode_matches_sentencepiece_for_concatenated_pieces(model):
    sampled_pieces = np.random.default_rng(0).choice(model.merges.lowest, (20_000, 3))
    texts = [
        first + second.lstrip() + third.lstrip()
        for first, second, third in sampled_pieces
    ]
    assert model.encode(pa.array(texts)).to_pylist() == REFERENCE_PROCESSOR.encode(
        texts
    )


def test_encodes_text_without_spaces_in_bounded_memory(model):
    text = base64.b64encode(np.random.default_rng(0).bytes(1_500_000)).decode()
    tracemalloc.start()
    encoded = model.encode(pa.array([text]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100 * len(text) and encoded.to_pylist() == REFERENCE_PROCESSOR.encode(
        [text]
    )


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1))
def test_decode_matches_sentencepiece(model, id_sequences):
    decoded = model.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_PROCESSOR.decode(ids) for ids in id_sequences
    ]


def test_decodes_null_and_out_of_vocabulary_ids(model):
    id_sequences = pa.array([None, [], [None], [-1, 32_000]], pa.list_(pa.int32()))
    assert model.decode(id_sequences).to_pylist() == ["", "", " ⁇ ", " ⁇  ⁇ "]


def test_rejects_scores_with_invalid_bpe_merge_order():
    scores = {"a": 0.0, "b": 0.0, "ab": -5.0, "abb": -1.0}
    with pytest.raises(ValueError, match="not a byte-pair model"):
        lattice.MergeTable(
            {piece: piece_id for piece_id, piece in enumerate(scores)}, scores
        )


def test_query_matches_sentencepiece(spark, small_dir):
    docs = read_stored_rows(small_dir, "documents")
    encoded = REFERENCE_PROCESSOR.encode([row["text"] for row in docs])
    expected = [(row["doc_id"], ids, len(ids), True) for row, ids in zip(docs, encoded)]
    assert sorted(queries.sentence_pieces(spark, small_dir).collect()) == sorted(
        expected
    )


def test_edge_case_rows_round_trip(spark):
    actual = collect_by_doc_id(
        decode_pieces(
            encode_pieces(make_edge_case_documents(spark), MODEL_FILE), MODEL_FILE
        )
    )
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        assert actual[doc_id].ids == REFERENCE_PROCESSOR.encode(text or "")
        assert actual[doc_id].round_trip and actual[doc_id].text == (text or "")


def test_flags_literal_space_marker_and_handles_empty_input(spark):
    assert (
        not encode_pieces(documents(spark, [(1, "a▁b")]), MODEL_FILE).first().round_trip
    )
    assert encode_pieces(documents(spark, []), MODEL_FILE).isEmpty()
