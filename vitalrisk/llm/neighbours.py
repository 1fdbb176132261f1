"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

The two codebooks are trained on a sample, but the full dataset is indexed. Adjacent cells are
packed into shards of bounded size, and oversized cells are split across several shards. Each query
traverses the cells, is routed only to the shards that hold them, and has its candidates reranked
there on the original vectors. Queries carry just their search radius rather than a list of cells.

The number of entries to probe depends on how clustered the data is, so it is calibrated. A bounded
set of trial queries is searched by brute force to find the number that achieves the target recall.
These queries are held out from codebook training: centroids are biased towards their training rows,
which would make those rows' neighbours unusually easy to find.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalrisk.llm.arrays import unpack_list_array, lengths_to_offsets, ranges
from vitalrisk.llm.multi_index import MultiIndex, squared_distances
from vitalrisk.llm.tasks import broadcast_model
from vitalrisk.runtime import materialize, parallelism, create_local_df

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_DISTANCE_BATCH_SIZE = 1 << 19
# Below this fraction of a shard, exact distances are cheaper than prefiltering. Affects speed only.
_PREFILTER_THRESHOLD = 0.15


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching the index.

    `sample_values`, `trial_queries` and `max_centroids` bound the data collected to the driver.
    Shards are as large as possible while keeping all tasks busy, within the `shard_rows` bounds.
    A `recall` of 1 probes every entry, making the search exact.
    """

    k: int = 10
    recall: float = 0.97
    sample_values: int = 1 << 22
    trial_queries: int = 200
    max_centroids: int = 1024
    cell_rows: int = 16
    shard_rows: tuple[int, int] = (512, 16_384)
    block_queries: int = 2048


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_list_array(vectors)[0].astype(float).reshape(len(vectors), -1)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the `(vec_id, embedding)` rows with a non-null id and a finite, non-zero vector."""
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    valid_df = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.select(F.col("vec_id").cast("bigint"), "embedding")


def _top_k_per_group(
    df: DataFrame, group_col: str, order_cols: list[str], k: int
) -> DataFrame:
    """Return each group's top k rows with their `rank`. Spark limits groups before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _sample_vectors(vectors: DataFrame, num_rows: int, sample_size: int) -> np.ndarray:
    """Sample up to `sample_size` distinct vectors from `num_rows` rows, in hash order."""
    row_hash = F.xxhash64("vec_id", "embedding")
    # Prefilter so that tasks don't each send `sample_size` rows. The margin covers random variation.
    prefiltered_df = vectors.where(
        row_hash / float(2**64) + 0.5 <= (2 * sample_size + 100) / num_rows
    )
    for source_df in (prefiltered_df, vectors):
        if len(
            sample_table := source_df.orderBy(row_hash).limit(sample_size).toArrow()
        ):
            break
    sample = _to_matrix(sample_table["embedding"])
    return sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]


def _assign_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    get_index = broadcast_model(vectors.sparkSession, index)
    cell_udf = F.arrow_udf(
        lambda batch: pa.array(get_index().cells(_to_matrix(batch)), pa.int32()), "int"
    )
    return vectors.withColumn("cell", cell_udf("embedding"))


def _estimate_entries_to_probe(
    entries: DataFrame,
    index: MultiIndex,
    cell_sizes: np.ndarray,
    trial_queries: np.ndarray,
    settings: SearchSettings,
) -> int:
    """Estimate the entries to probe for the target recall from trial queries' exact neighbours."""
    if settings.recall == 1 or not len(trial_queries):
        return int(cell_sizes.sum())
    get_queries = broadcast_model(entries.sparkSession, trial_queries)
    top_k = settings.k + 1
    schema = "trial bigint, distance double, vec_id bigint, cell int"

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(get_queries(), _to_matrix(batch["embedding"]))
            nearest = np.argpartition(distances, min(top_k, len(batch)) - 1)[:, :top_k]
            trial_idx = np.repeat(np.arange(len(nearest)), nearest.shape[1])
            row_idx = nearest.ravel()
            neighbour_cols = batch.select(["vec_id", "cell"]).take(row_idx).columns
            names = ["trial", "distance", "vec_id", "cell"]
            yield pa.record_batch(
                [trial_idx, distances[trial_idx, row_idx], *neighbour_cols], names
            )

    ranked_df = _top_k_per_group(
        entries.mapInArrow(search_batches, schema),
        "trial",
        ["distance", "vec_id"],
        top_k,
    )
    trial_cells = (
        ranked_df.where("rank > 1")
        .groupBy("trial")
        .agg(F.collect_list("cell"))
        .collect()
    )
    depths = [
        index.entries_before(trial_queries[i], cell_sizes, cells)
        for i, cells in trial_cells
    ]
    depth = np.quantile(
        np.concatenate([[0], *depths]), settings.recall, method="higher"
    )
    return max(int(depth) + 1, top_k)


def _shard_layout(
    cell_sizes: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first shard and shard count. Small cells share the leading shards."""
    is_oversized = cell_sizes > shard_rows
    packed_shards = (
        lengths_to_offsets(np.where(is_oversized, 0, cell_sizes)) // shard_rows
    )
    shard_counts = np.where(is_oversized, -(-cell_sizes // shard_rows), 1)
    dedicated_shards = (
        packed_shards[-1] + 1 + lengths_to_offsets(shard_counts * is_oversized)[:-1]
    )
    return np.where(is_oversized, dedicated_shards, packed_shards[:-1]), shard_counts


def _prefilter_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    squared_norms: np.ndarray,
    mask: np.ndarray,
    k: int,
) -> np.ndarray:
    """Narrow the candidate `mask` to pairs that could be among a query's k nearest.

    Squared distances are approximated with one matrix product and the vectors' `squared_norms`. A
    pair is pruned only if k others are nearer by more than that product's rounding error bound.
    """
    float_info = np.finfo(float)
    with np.errstate(over="ignore", invalid="ignore"):
        scale = np.square(queries).sum(axis=1)[:, None] + squared_norms
        estimates = scale - 2 * queries @ vectors.T
        error_bound = (
            4 * (queries.shape[1] + 4) * float_info.eps * scale + float_info.tiny
        )
        upper_bounds = np.where(mask, estimates + error_bound, np.inf)
        kth = min(k, len(vectors)) - 1
        return mask & ~(
            estimates - error_bound > np.partition(upper_bounds, kth)[:, kth, None]
        )


def _rerank(index: MultiIndex, k: int, probes: pa.Table, entries: pa.Table) -> pa.Table:
    """Return each query's k nearest entries in a shard, from the cells within its search radius."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(probes) and len(entries):
        cells, cell_indices = np.unique(entries["cell"].to_numpy(), return_inverse=True)
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries["embedding"])
        squared_norms = np.square(vectors).sum(axis=1)
        for batch in probes.to_batches(max(1, _DISTANCE_BATCH_SIZE // len(ids))):
            query_ids, queries = batch["query_id"].to_numpy(), _to_matrix(
                batch["query"]
            )
            cell_distances = np.stack(
                [index.cell_distances(query, cells) for query in queries]
            )
            in_radius = cell_distances <= batch["reach"].to_numpy()[:, None]
            mask = in_radius.take(cell_indices, axis=1) & (ids != query_ids[:, None])
            if np.count_nonzero(mask) > _PREFILTER_THRESHOLD * mask.size:
                mask = _prefilter_candidates(queries, vectors, squared_norms, mask, k)
            for query_id, query, rows in zip(
                query_ids, queries, map(np.flatnonzero, mask)
            ):
                distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
                nearest = np.lexsort((ids[rows], distances))[:k]
                results.append(
                    (
                        np.full(len(nearest), query_id),
                        ids[rows[nearest]],
                        distances[nearest],
                    )
                )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index of `(vec_id, embedding, cell)` entries. `sizes` holds the entry count per cell."""

    entries: DataFrame
    codebooks: MultiIndex
    sizes: np.ndarray
    entries_to_visit: int
    settings: SearchSettings

    def _layout(self) -> tuple[np.ndarray, np.ndarray]:
        rows_per_task = self.sizes.sum() // parallelism(self.entries.sparkSession)
        return _shard_layout(
            self.sizes, np.clip(rows_per_task, *self.settings.shard_rows)
        )

    def _visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and shard to probe, with the search radius in `reach`."""
        layout = self._layout()
        get_routing = broadcast_model(
            queries.sparkSession, (self.codebooks, self.sizes.tolist(), *layout)
        )
        num_entries = self.entries_to_visit
        names = ["query_id", "query", "shard", "reach"]

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codebooks, cell_sizes, first_shard, shard_counts = get_routing()
            for batch in batches:
                for row_idx, query in enumerate(_to_matrix(batch["embedding"])):
                    cells, radius = codebooks.probe(query, cell_sizes, num_entries)
                    shards = np.unique(ranges(first_shard[cells], shard_counts[cells]))
                    query_cols = batch.take(np.full(len(shards), row_idx)).columns
                    yield pa.record_batch(
                        [*query_cols, shards, np.full(len(shards), radius)], names
                    )

        vector_type = queries.schema["embedding"].dataType.simpleString()
        schema = f"query_id bigint, query {vector_type}, shard bigint, reach double"
        return queries.mapInArrow(route_queries, schema)

    def _sharded_entries(self) -> DataFrame:
        first_shard, shard_counts = self._layout()
        cells = np.flatnonzero(self.sizes)
        layout = pa.table(
            {"cell": cells, "first": first_shard[cells], "spread": shard_counts[cells]}
        )
        layout_df = F.broadcast(self.entries.sparkSession.createDataFrame(layout))
        joined_df = self.entries.join(layout_df, "cell")
        shard = F.expr("first + pmod(xxhash64(vec_id), spread)").alias("shard")
        return joined_df.select(*self.entries.columns, shard)

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the approximate k nearest to each valid `(vec_id, embedding)`, excluding its id."""
        dimension = self.codebooks.first.shape[1] + self.codebooks.second.shape[1]
        valid_queries = (
            filter_valid_vectors(queries)
            .where(F.size("embedding") == dimension)
            .distinct()
        )
        probes = materialize(self._visits(valid_queries))
        # Replicate hot shards to limit skew. Each replica serves one block of queries.
        num_blocks = F.ceil(F.count("*") / self.settings.block_queries).alias("blocks")
        replica_counts = materialize(probes.groupBy("shard").agg(num_blocks))
        salted_queries = probes.join(replica_counts, "shard").selectExpr(
            "shard AS s",
            "pmod(xxhash64(query_id), blocks) AS b",
            "query_id",
            "query",
            "reach",
        )
        entries = self._sharded_entries()
        replicated_entries = entries.join(replica_counts, "shard").selectExpr(
            "shard AS s",
            "explode(sequence(0L, blocks - 1)) AS b",
            *self.entries.columns,
        )
        k = self.settings.k
        schema = "query_id bigint, vec_id bigint, score double"
        get_index = broadcast_model(queries.sparkSession, self.codebooks)
        cogrouped = salted_queries.groupBy("s", "b").cogroup(
            replicated_entries.groupBy("s", "b")
        )
        candidates = cogrouped.applyInArrow(
            lambda left, right: _rerank(get_index(), k, left, right), schema
        )
        nearest_df = _top_k_per_group(candidates, "query_id", ["score", "vec_id"], k)
        return nearest_df.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> VectorIndex | None:
    """Index the valid `(vec_id, embedding)` rows, or return None if there are none.

    Only vectors of the most common dimension are indexed, as the others are not comparable.
    Identical vectors tie on distance, so only their k + 1 smallest ids can appear in a result.
    Indexing just those keeps heavily duplicated data cheap to search without changing results.
    """
    valid_df = filter_valid_vectors(vectors)
    dim_counts = valid_df.groupBy(F.size("embedding").alias("width")).count()
    modal_dim = dim_counts.orderBy(F.desc("count"), "width").first()
    if modal_dim is None:
        return None
    indexable_df = valid_df.where(F.size("embedding") == modal_dim.width)
    num_centroids = math.ceil(math.sqrt(modal_dim["count"] / settings.cell_rows))
    sample_size = (
        max(settings.sample_values // modal_dim.width, 1) + settings.trial_queries
    )
    sample = _sample_vectors(indexable_df, modal_dim["count"], sample_size)
    num_held_out = min(settings.trial_queries, len(sample) // 2)
    train_vectors, trial_queries = np.split(sample, [len(sample) - num_held_out])
    codebooks = MultiIndex.fit(
        train_vectors, min(num_centroids, settings.max_centroids)
    )
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    capped_df = indexable_df.withColumn("place", id_rank).where(
        F.col("place") <= settings.k + 1
    )
    entries = materialize(_assign_cells(capped_df.drop("place").distinct(), codebooks))
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.n_cells, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    entries_to_probe = _estimate_entries_to_probe(
        entries, codebooks, cell_sizes, trial_queries, settings
    )
    return VectorIndex(entries, codebooks, cell_sizes, entries_to_probe, settings)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's nearest neighbours as `(query_id, rank, vec_id, score)`.

    `score` is the exact distance in double precision, and ties are broken by the smaller id. Null,
    zero and non-finite vectors, and rows with a null id, are excluded from both inputs. Duplicate
    rows count once.
    """
    index = build_index(vectors, settings)
    return (
        index.search(queries)
        if index
        else create_local_df(vectors.sparkSession, [], NEIGHBOURS_SCHEMA)
    )
