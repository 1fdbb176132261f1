import os
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support import read_stored_rows
from vitalrisk.llm import queries, token_store
from vitalrisk.llm.addressable_codes import CHUNK_WIDTHS, AddressableCodes
from vitalrisk.runtime import create_local_df

WORD_TOKENIZER_FILE = queries.tokenizer_path(queries.WORD_TOKENIZER)
FRAGMENTS = [
    *"aZs' \n\t.=1é語Σİ\u0301\u0338\u00a0\u2003\x1c\x00",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(texts, tokenizer_file=WORD_TOKENIZER_FILE):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    return token_store.TextEncoder(queries.tokenizer_path(request.param))


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoder_matches_reference_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_full_word_cache_does_not_affect_results():
    encoder = token_store.TextEncoder(WORD_TOKENIZER_FILE)
    rng = Random(1)
    encoder.cache.max_bytes = 2000
    texts = [prose(rng, 300) for _ in range(6)]
    assert [
        encoder.encode(pa.array([text]))[0].as_py() for text in texts
    ] == reference_token_ids(texts)
    assert 0 < len(encoder.cache.words) < 100


@pytest.mark.parametrize("chunk_bits", CHUNK_WIDTHS)
@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 200_000])
def test_codes_round_trip_and_support_random_access(chunk_bits, count):
    ids = np.random.default_rng(count).zipf(1.05, count) % 300_000
    codes = AddressableCodes.encode(ids, chunk_bits)
    np.testing.assert_array_equal(codes.decode(), ids)
    np.testing.assert_array_equal(codes.at(np.arange(count)[::-7]), ids[::-7])
    with pytest.raises(IndexError):
        codes.at([count])


def test_codes_use_less_than_two_bytes_per_token():
    codes = AddressableCodes.encode(
        np.random.default_rng(0).zipf(1.3, 100_000) % 49_408, 4
    )
    assert (
        sum(map(len, [codes.symbols, *codes.chunks, *codes.bitmaps, *codes.ranks]))
        < 150_000
    )


def test_query_matches_reference_tokenizer(spark, small_dir):
    docs = sorted(
        read_stored_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    streams = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids([row["text"] for row in docs])
    ]
    starts = accumulate(map(len, streams), initial=0)
    expected = [
        (d["doc_id"], start, len(s), zlib.crc32(s))
        for d, start, s in zip(docs, starts, streams)
    ]
    assert sorted(queries.stored_tokens(spark, small_dir).collect()) == expected


def test_lookup_finds_every_position_across_tasks_and_segments(
    spark, tmp_path, separate_tasks
):
    rng = Random(4)
    store_path = str(tmp_path / "store")
    rows = [(doc_id, prose(rng, rng.randrange(90))) for doc_id in range(-50, 250)]
    docs = documents(spark, rng.sample(rows, len(rows)))
    token_store.write_token_store(
        docs, store_path, WORD_TOKENIZER_FILE, 2, segment_bytes=3000
    )
    segments = token_store.read_segments(spark, store_path).select("part").collect()
    assert 1 < len(set(segments)) < len(segments)
    stream = [
        token
        for ids in reference_token_ids([text for _, text in rows])
        for token in (*ids, 2)
    ]
    positions_df = spark.range(-3, len(stream) + 3).toDF("position")
    assert sorted(
        token_store.lookup_tokens(positions_df, store_path).collect()
    ) == list(enumerate(stream))
    with pytest.raises(Exception, match="already exists"):
        token_store.write_token_store(docs, store_path, WORD_TOKENIZER_FILE, 2)


def test_small_lookup_pushes_down_segment_filters(
    spark, tmp_path, separate_tasks, capsys
):
    texts = [prose(Random(i), 50) for i in range(300)]
    store_path = str(tmp_path / "store")
    token_store.write_token_store(
        documents(spark, enumerate(texts)), store_path, WORD_TOKENIZER_FILE, 2, 4, 2000
    )
    stream = [token for ids in reference_token_ids(texts) for token in (*ids, 2)]
    segment = (
        token_store.read_segments(spark, store_path)
        .where("part = 1 AND offset > 0")
        .first()
    )
    boundaries = [segment.start, segment.start + segment.n_tokens - 1]
    invalid_positions = [None, -1, len(stream), -(2**63), 2**63 - 1]

    def lookup(positions, **options):
        positions_df = create_local_df(
            spark, [(position,) for position in positions], "position bigint"
        )
        return token_store.lookup_tokens(positions_df, store_path, **options)

    result = lookup([*boundaries, *boundaries, *invalid_positions])
    result.explain("formatted")
    assert (
        f"EqualTo(part,1), EqualTo(offset,{segment.offset})" in capsys.readouterr().out
    )
    expected = [(position, stream[position]) for position in boundaries]
    assert (
        sorted(result.collect())
        == expected
        == sorted(lookup(boundaries, max_listed=0).collect())
    )
    assert lookup(invalid_positions).collect() == []


def test_worker_crash_mid_write_does_not_affect_output(spark, tmp_path, monkeypatch):
    class CrashingCodes(AddressableCodes):
        written = 0

        @classmethod
        def encode(cls, ids, chunk_bits):
            cls.written += 1
            if cls.written == 3 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                os._exit(1)
            return AddressableCodes.encode(ids, chunk_bits)

    texts = [prose(Random(i), 50) for i in range(100)]
    store_path = str(tmp_path / "store")
    monkeypatch.setattr(token_store, "AddressableCodes", CrashingCodes)
    token_store.write_token_store(
        documents(spark, enumerate(texts)), store_path, WORD_TOKENIZER_FILE, 2, 4, 2000
    )
    actual = token_store.read_documents(spark, store_path).sort("start").collect()
    assert (tmp_path / "died").exists() and [
        row.ids[:-1] for row in actual
    ] == reference_token_ids(texts)


def test_handles_edge_case_rows(spark, tmp_path):
    token_store.write_token_store(
        make_edge_case_documents(spark), str(tmp_path), WORD_TOKENIZER_FILE, 2
    )
    actual = token_store.read_documents(spark, str(tmp_path)).sort("start").collect()
    rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0]))
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert [row.ids[:-1] for row in actual] == reference_token_ids(
        [row[1] or "" for row in rows]
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_handles_empty_input(spark, tmp_path):
    token_store.write_token_store(
        documents(spark, []), str(tmp_path), WORD_TOKENIZER_FILE, 2
    )
    assert token_store.read_documents(spark, str(tmp_path)).isEmpty()
