"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and even a long path of n nodes converges in roughly log(n) iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalrisk.llm.skew import with_group_min
from vitalrisk.runtime import materialize


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def _contract_edge_blocks(links: DataFrame, block_size: int) -> DataFrame:
    """Contract blocks of about `block_size` edges locally to reduce work in the star steps."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_iter = iter(batches)
        for first_batch in batch_iter:
            block = [first_batch]
            while sum(map(len, block)) < block_size and (
                batch := next(batch_iter, None)
            ):
                block.append(batch)
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(block).columns
            )
            yield pa.record_batch(list(contract_edges(*endpoints)), ["node", "other"])

    edges = materialize(links.select("node", "other"))
    return edges.coalesce(edges.count() // block_size + 1).mapInArrow(
        contract_partition, edges.schema
    )


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_min(_symmetrise_edges(links), ["node"], "other").where(
        "other > node"
    )
    return neighbours.select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    neighbours = with_group_min(links, ["node"], "other")
    return neighbours.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrise_edges(links).groupBy("node")
    degrees = nodes.agg(F.min("other").alias("least"), F.count("*").alias("n"))
    return degrees.where("least < node AND n > 1").count() == 0


def connected_components(links: DataFrame, block_size: int = 500_000) -> DataFrame:
    """Compute `(node, component)` assignments from `(node, other)` edges.

    A component is identified by its minimum node, which has no output row of its own. Edges are
    undirected and may contain duplicates.
    """
    links = materialize(_contract_edge_blocks(links, block_size).distinct())
    step, next_step = _small_star, _large_star
    while not _is_star_forest(links):
        links = materialize(step(links).distinct())
        step, next_step = next_step, step
    return links.withColumnRenamed("other", "component")
