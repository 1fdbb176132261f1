from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import INF, NAN, table_to_rows, read_stored_rows
from vitalrisk.llm import neighbours, queries
from vitalrisk.llm.multi_index import MultiIndex
from vitalrisk.llm.neighbours import (
    SearchSettings,
    _shard_layout,
    build_index,
    find_nearest_neighbours,
)
from vitalrisk.runtime import create_local_df

RNG = np.random.default_rng(9)


def table(spark, rows):
    return create_local_df(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    ).repartition(3)


def compute_recall(result_df, vectors, query_ids):
    """Validate every rank and score, then return recall@10 against a brute-force search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(query_ids)
    for query_id, rows in rows_by_query.items():
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        del distances[query_id]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(distances[row.vec_id], rel=1e-12) for row in rows
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(sorted(distances, key=distances.get)[:10])
        )
    return hits / (10 * len(rows_by_query))


def test_traverse_yields_each_cell_once_in_distance_order():
    index = MultiIndex.fit(RNG.normal(size=(300, 7)), 9)
    query = RNG.normal(size=7)
    cell_distances = np.add.outer(*index.half_distances(query)).ravel()
    assert list(index.traverse(query)) == sorted(
        zip(cell_distances, range(index.n_cells))
    )
    assert index.cells(query[None]) == [cell_distances.argmin()]


@pytest.mark.parametrize("entries", [1, 2, 7, 1000])
def test_probe_radius_covers_exactly_the_probed_cells_including_ties(entries):
    grid = np.arange(-2.0, 3)[:, None]
    index = MultiIndex(grid, grid)
    query = np.zeros(2)
    sizes = np.arange(25) % 3
    cells, radius = index.probe(query, sizes.tolist(), entries)
    nonempty_cells = np.flatnonzero(sizes)
    assert (
        sorted(cells)
        == nonempty_cells[
            index.cell_distances(query, nonempty_cells) <= radius
        ].tolist()
    )
    assert sizes[cells].sum() >= min(entries, sizes.sum())


@pytest.mark.filterwarnings("ignore:overflow")
@pytest.mark.parametrize(
    ("centre", "step"), [(0, 1), (1e9, 0.01), (0, 1e-162), (1e160, 1e150)]
)
@pytest.mark.parametrize("share", [0.05, 0.5])
def test_reranking_is_exact_when_matmul_loses_precision(centre, step, share):
    rng = np.random.default_rng(3)
    points = centre + step * rng.integers(-3, 4, (300, 6)).astype(float)
    ids = rng.permutation(300)
    cells = rng.integers(16, size=300)
    index = MultiIndex(points[:4, :3], points[:4, 3:])
    probes, expected = [], []
    for query_id, query in zip(ids[:20], points):
        cell_distances, exact_distances = index.cell_distances(
            query, cells
        ), np.linalg.norm(points - query, axis=1)
        radius = np.quantile(cell_distances, share)
        probes.append({"query_id": query_id, "query": query, "reach": radius})
        is_candidate = (cell_distances <= radius) & (ids != query_id)
        expected += [
            (query_id, i, score)
            for score, i in sorted(
                zip(exact_distances[is_candidate], ids[is_candidate])
            )[:10]
        ]
    entries = pa.table({"vec_id": ids, "embedding": points.tolist(), "cell": cells})
    assert (
        table_to_rows(
            neighbours._rerank(index, 10, pa.Table.from_pylist(probes), entries)
        )
        == expected
    )


def test_shard_size_is_bounded_and_large_cells_get_dedicated_shards():
    sizes = np.array([30, 0, 90, 1000, 99, 100, 5, 101])
    first_shard, n_shards = _shard_layout(sizes, 100)
    assert n_shards.tolist() == [1, 1, 1, 10, 1, 1, 1, 2]
    assert np.bincount(first_shard[n_shards == 1], sizes[n_shards == 1]).max() < 200
    assert first_shard[n_shards == 1].max() < first_shard[3] == first_shard[7] - 10


def test_query_meets_recall_target(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(medium_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, medium_dir), vectors, query_ids
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_candidates_across_shards_and_blocks(spark):
    points = RNG.normal(size=(40, 16)).repeat(100, axis=0) + RNG.normal(
        0, 0.1, (4000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    index = build_index(vectors_df, SearchSettings(shard_rows=(1, 64), block_queries=4))
    assert (
        index.entries.count() == index.sizes.sum() == 4000
        and index.entries_to_visit < 800
    )
    result_df = index.search(vectors_df.where("vec_id % 20 = 0"))
    assert compute_recall(result_df, vectors, range(0, 4000, 20)) >= 0.9


def test_high_dimensional_clusters_meet_recall_target_with_small_sample(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 256)).repeat(20, axis=0) + rng.normal(
        0, 0.5, (6000, 256)
    )
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist())
    )
    vectors_df = table(spark, vectors.items())
    index = build_index(vectors_df, SearchSettings(sample_values=250 * 256))
    result_df = index.search(vectors_df.where("vec_id % 20 = 0"))
    assert compute_recall(result_df, vectors, range(0, 6000, 20)) >= 0.95
    assert index.entries_to_visit < 3000


def test_search_is_exact_when_recall_target_is_one(spark):
    vectors = dict(enumerate(np.random.default_rng(5).normal(size=(600, 8)).tolist()))
    vectors_df = table(spark, vectors.items())
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df, SearchSettings(recall=1, trial_queries=5)
    )
    assert compute_recall(result_df, vectors, range(600)) == 1


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    vectors_df = table(
        spark, [(i, [1.0, 2.0] if i % 3 == 0 else [i, -i]) for i in range(600)]
    )
    actual = sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id IN (6, 597)")
        ).collect()
    )
    expected = [0, 3, *range(9, 31, 3), *range(0, 28, 3)]
    assert [row.vec_id for row in actual] == expected and {
        row.score for row in actual
    } == {0}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [NAN, 1.0],
        [-INF, 1.0],
        [None, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [0.0, 8.0]),
        (22, [6.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_rows, (None, [3.0, 4.0])])
    )
    actual = sorted(
        find_nearest_neighbours(vectors_df, vectors_df.where("vec_id <= 20")).collect()
    )
    assert actual == [(20, 1, 21, 5.0), (20, 2, 22, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result_df = find_nearest_neighbours(table(spark, rows), table(spark, rows))
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
