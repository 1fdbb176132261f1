import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_matches_sql, assert_same_rows
from vitalrisk.llm import queries, queries_sql, skew
from vitalrisk.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids), sha256(text.encode()).digest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_query_matches_sql(spark, medium_dir):
    result_df = queries.exact_duplicate_groups(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, medium_dir)


@pytest.mark.parametrize("hash_bytes", [16, 1, 0])
def test_hash_collisions_do_not_merge_distinct_texts(spark, hash_bytes):
    rng, characters = Random(1), "aA \t\n\x0b\u00a0"
    texts = ["".join(rng.choices(characters, k=rng.randrange(6))) for _ in range(900)]
    rows = list(enumerate([*texts, None, *["a third of the rows"] * 450]))
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), hash_bytes),
        reference_exact_duplicates(rows),
    )


def test_handles_edge_case_rows(spark):
    actual = collect_by_doc_id(find_exact_duplicates(make_edge_case_documents(spark)))
    assert [actual[i][1:4] for i in (1, 2, 3)] == [
        (1, 2, True),
        (1, 2, False),
        (3, 1, True),
    ]
    assert [actual[i][1:4] for i in (7, 8, None)] == [
        (7, 3, True),
        (7, 3, False),
        (None, 1, True),
    ]


@pytest.mark.parametrize("filter_words", [skew.FILTER_WORDS, 1])
def test_dedup_preserves_columns_regardless_of_id_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(skew, "FILTER_WORDS", filter_words)
    docs = make_edge_case_documents(spark)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = collect_by_doc_id(
        deduped_df,
        [row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] not in (2, 8)],
    )
    assert list(actual[7]) == [7, "kalo mine suta", "aa", "s", 14, *CONFLICTING_COLUMNS]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_salting_spreads_hot_key_across_tasks(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    hot_key_df = skew.with_group_min(skewed_df, ["key"], "id").where("key = 0")
    assert hot_key_df.select("least", "group_size").distinct().collect() == [
        (0, 10_000)
    ]
    salt_counts = (
        skew._with_salt(skewed_df.where("key = 0"), "id")
        .groupBy("_salt")
        .count()
        .collect()
    )
    assert len(salt_counts) >= 8 and max(n for _, n in salt_counts) < 1500
