"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalrisk.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ber eit ach ver zu grün".split(),
    "cc": "жа ло ми не су да ри бо".split(),
}
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "_text _salt _word _bits row key lot size score kept hash content label weight least "
    "group_size fingerprint mask rejected ids n_tokens segments copy pos n whole cell rank id a.b"
).split()


def prose(rng: Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


LONG_TEXT = prose(Random(0), 400_000)
# Covers nulls, texts without words, a very long text and word, a duplicate row, and ties.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "s"),
    (3, " \t\r\n", "aa", None),
    (4, "123 !!! 456", None, "s"),
    (5, LONG_TEXT, "aa", "t"),
    (6, "ka" * 20_000, "aa", "t"),
    (7, "kalo mine suta", "aa", "s"),
    (7, "kalo mine suta", "aa", "s"),
    (8, "kalo  mine\nsuta", "aa", "t"),
    (9, "Schung\u00a0\u2003BERGRÜN \x00 🙂 e\u0301 İ", "bb", "é"),
    (None, "achver zuber eitsch", "bb", "s"),
    (-(2**63), "ripo", "aa", "s"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` rows, optionally followed by `lang` and `source`."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_local_df(spark, rows_with_length, DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def collect_by_doc_id(
    df: DataFrame, expected_rows: Sequence[Sequence] = EDGE_CASE_ROWS
) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the ids match `expected_rows`."""
    actual_rows = df.collect()
    assert sorted((row.doc_id for row in actual_rows), key=str) == sorted(
        (r[0] for r in expected_rows), key=str
    )
    return {row.doc_id: row for row in actual_rows}


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
