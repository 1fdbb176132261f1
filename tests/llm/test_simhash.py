import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    reference_components,
    documents,
    make_edge_case_documents,
)
from tests.support import setting, read_stored_rows
from vitalrisk.llm import queries, simhash
from vitalrisk.llm.components import connected_components, contract_edges
from vitalrisk.runtime import create_local_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_components(fingerprints, radius=4):
    ids = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    return reference_components(ids, ((ids[a], ids[b]) for a, b in near_pairs))


def flip_bits(value, bits):
    value ^= sum(1 << bit for bit in bits)
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_every_bit_difference_within_radius(radius):
    bits = [1 << bit for bit in range(64)]
    differences = np.fromiter(map(sum, combinations(bits, radius)), np.uint64)
    masks = np.array(simhash.covering_masks(radius)).view(np.uint64)
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()


def test_refined_masks_cover_all_pairs_and_leave_few_free_bits():
    for mask in simhash.covering_masks(4):
        free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        differences = np.fromiter(map(sum, combinations(free_bits, 4)), np.uint64)
        refined_masks = np.array(simhash.covering_masks(4, mask)).view(np.uint64)
        assert ((differences[:, None] & refined_masks) == 0).any(axis=1).all()
        assert np.bitwise_count(~refined_masks).max() <= 16


def test_query_matches_brute_force(spark, medium_dir):
    docs = read_stored_rows(medium_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in docs}
    groups = reference_simhash_components(fingerprints)
    expected = [
        (i, f"{value:016x}", groups[i], groups[i] == i)
        for i, value in fingerprints.items()
    ]
    assert sorted(queries.near_duplicate_groups(spark, medium_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("bucket_rows", [4096, 40])
def test_grouping_handles_chains_dense_clusters_and_near_misses(spark, bucket_rows):
    rng = Random(2)
    centre = rng.getrandbits(64)
    values = [flip_bits(rng.getrandbits(64), [])]
    for _ in range(40):
        values.append(flip_bits(values[-1], rng.sample(range(64), 4)))
    for _ in range(900):
        values.append(flip_bits(centre, rng.sample(range(0, 64, 3), rng.randrange(9))))
    for _ in range(100):
        values += [
            isolated := flip_bits(rng.getrandbits(64), []),
            flip_bits(isolated, range(59, 64)),
        ]
    fingerprints = dict(zip(rng.sample(range(10**6), len(values)), values))
    df = create_local_df(
        spark, list(fingerprints.items()), "doc_id bigint, fingerprint bigint"
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 997):
        actual = simhash.group_fingerprints(df, bucket_rows=bucket_rows).collect()
    assert {
        row.doc_id: row.component_id for row in actual
    } == reference_simhash_components(fingerprints)


@pytest.mark.parametrize("broadcast", [simhash.MAX_BROADCAST_BUCKETS, 0])
def test_splits_oversized_bucket(spark, monkeypatch, broadcast):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BUCKETS", broadcast)
    mask = simhash.covering_masks(4)[0]
    fingerprints = spark.range(3000).select(
        F.xxhash64("id").bitwiseAND(~mask).alias("fingerprint")
    )
    buckets = simhash._bucketed(fingerprints, 4, 1024).groupBy(
        "mask", F.expr("fingerprint & mask")
    )
    max_bucket_size, total_rows = (
        buckets.count().agg(F.max("count"), F.sum("count")).first()
    )
    assert max_bucket_size < 20 and total_rows == 3000 * (30 + 31)


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_edge_contraction_preserves_components(edges):
    nodes, roots = contract_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


@pytest.mark.parametrize("block_links", [1, 500_000])
def test_connected_components_of_chain_and_star_graphs(spark, block_links):
    chain = Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (5, 5),
        (7, 8),
    ]
    edges_df = create_local_df(spark, edges, "node bigint, other bigint").repartition(3)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        actual = connected_components(edges_df, block_links).collect()
    star_roots = dict.fromkeys([*range(101, 300), 999], 100)
    assert dict(actual) == dict.fromkeys(range(1, 60), 0) | star_roots


def test_handles_edge_case_rows(spark):
    actual = collect_by_doc_id(
        simhash.find_near_duplicates(make_edge_case_documents(spark))
    )
    assert all(
        actual[i].fingerprint % 2**64 == reference_fingerprint(text)
        for i, text, *_ in EDGE_CASE_ROWS
    )
    assert [actual[i].component_id for i in (1, 2, 3, 7, 8, None)] == [
        1,
        1,
        1,
        7,
        7,
        None,
    ]
    assert {i for i, row in actual.items() if not row.kept} == {2, 3, 8}


def test_handles_empty_input_and_rejects_out_of_range_radius(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="radius must be"):
        simhash.group_fingerprints(spark.range(1), radius=20)
