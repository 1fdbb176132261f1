from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest

from tests.llm.support import (
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, setting, read_stored_rows
from vitalrisk.llm import queries
from vitalrisk.llm.mixing import cyclic_weights, fixed_weights, plan_mix

CYCLIC_WEIGHTS = cyclic_weights((1, 2, 3))


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle((1, 2, 3)),
        )
    )
    capped = {}
    while True:
        remaining = sum(source_sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: Fraction(remaining * uncapped[name], sum(uncapped.values()))
            for name in uncapped
        }
        newly_capped = {
            name: 3 * source_sizes[name]
            for name in uncapped
            if targets[name] > 3 * source_sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(allocations):
    source_sizes = Counter()
    sampled_words = Counter()
    truncated_counts = Counter()
    for row in allocations:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        truncated_counts[row.source] += row.taken % max(row.size, 1) > 0
    targets = reference_targets(source_sizes)
    for row in allocations:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_counts.values()) <= 1


def test_query_meets_all_word_count_targets(spark, medium_dir):
    allocations = queries.source_mix(spark, medium_dir).collect()
    word_counts = {
        row["doc_id"]: count_words(row["text"])
        for row in read_stored_rows(medium_dir, "documents")
    }
    assert {row.doc_id: row.size for row in allocations} == word_counts
    assert_meets_targets(allocations)


def test_skewed_mix_samples_prefix_of_random_order(spark, separate_tasks):
    rng = Random(5)
    doc_counts = {
        "hot": 900,
        "Z": 150,
        "a": 2,
        "é": 90,
        "\uffff": 40,
        "🙂": 200,
        "null": 9,
        None: 70,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(i, prose(rng, rng.randrange(30)), None, s) for i, s in enumerate(sources)]
    rows.append((-1, "", None, "no words"))
    docs = documents(spark, rows)
    mix = plan_mix(docs, CYCLIC_WEIGHTS)
    allocations = collect_by_doc_id(mix.shares(), rows)
    assert_meets_targets(list(allocations.values()))

    ordered_by_source = defaultdict(list)
    for row in mix.sized.sort("lot").collect():
        ordered_by_source[row.key].append(allocations[row.doc_id])
    for source_rows in ordered_by_source.values():
        remaining = sum(row.taken for row in source_rows)
        expected = Counter()
        for row in source_rows * 3:
            expected[row.doc_id] += min(row.size, remaining)
            remaining -= min(row.size, remaining)
        assert {row.doc_id: row.taken for row in source_rows} == dict(expected)

    texts = {row[0]: row[1] for row in rows}
    output_word_counts = Counter()
    for row in mix.documents(docs).collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        output_word_counts[row.doc_id] += count_words(row.text)
    assert output_word_counts == {
        i: row.taken for i, row in allocations.items() if row.taken
    }

    with setting(spark, "spark.sql.shuffle.partitions", 3):
        rerun_df = plan_mix(
            documents(spark, rows[::-1], partitions=2), CYCLIC_WEIGHTS
        ).shares()
        assert_same_rows(rerun_df, allocations.values())


def test_fixed_weights_respect_max_epochs_when_budget_exceeds_caps(spark):
    docs = documents(spark, [(i, "ka lo", None, "abc"[i % 3]) for i in range(30)])
    allocations_df = plan_mix(
        docs, fixed_weights({"a": 1, "b": 9}), share=5, max_epochs=2
    ).shares()
    assert dict(allocations_df.groupBy("source").sum("taken").collect()) == {
        "a": 40,
        "b": 40,
        "c": 0,
    }


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mix = plan_mix(docs, CYCLIC_WEIGHTS)
    allocations = collect_by_doc_id(mix.shares())
    assert [(allocations[i].size, allocations[i].taken) for i in (1, 2, 3)] == [
        (0, 0)
    ] * 3
    assert [allocations[i].taken for i in (7, None)] == [9, 9]
    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    rows = mixed_df.collect()
    assert (
        sum(count_words(row.text) for row in rows)
        == sum(r.size for r in allocations.values()) + 3
    )
    assert Counter(row.doc_id for row in rows)[7] == 6


def test_handles_empty_input(spark):
    mix = plan_mix(documents(spark, []), CYCLIC_WEIGHTS)
    assert mix.shares().isEmpty() and mix.documents(documents(spark, [])).isEmpty()
