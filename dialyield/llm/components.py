"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.llm.grouping import with_group_totals
from dialyield.sources.scratch import materialize

_BATCHES_PER_CHUNK = 100


def connected_components(input_edges: DataFrame, max_iterations: int = 64) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's minimum id.

    ``input_edges`` has long columns ``a`` and ``b``. Edges are first contracted within each
    partition. Large-star and small-star steps (Kiveris et al., 2014) then alternate until the graph
    is a star forest. The iteration count grows with the logarithm of the component size. Each
    iteration is materialized, so losing an executor only requires recomputing part of one.
    """
    edges = _contract_edges(input_edges)
    for _ in range(max_iterations):
        edges = materialize(edges, "stars")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))
    raise RuntimeError(f"The components did not settle in {max_iterations} rounds")


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = np.concatenate(
                [col.to_numpy() for col in pa.concat_batches(chunk).columns]
            )
            ids, node_idx = np.unique(endpoints, return_inverse=True)
            roots = ids[_find_component_roots(len(ids), *np.split(node_idx, 2))]
            yield pa.record_batch({"node": ids, "root": roots}).filter(ids != roots)

    # Rebalancing co-locates edges to the same node, but splits skewed partitions.
    rebalanced_edges = edges.select("a", "b").filter("a != b").hint("rebalance", "b")
    return rebalanced_edges.mapInArrow(contract_partition, "node long, root long")


def _orient_edges(df: DataFrame, a: Column, b: Column) -> DataFrame:
    edges = df.filter(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )
    return edges.distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "root", "root", "node").alias("own", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_totals(
        _symmetrise_edges(edges), ["own"], "other", least=(F.min, "other")
    )
    larger_neighbours = adjacency.filter(F.col("other") > F.col("own"))
    return _orient_edges(larger_neighbours, F.col("other"), F.least("own", "least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    adjacency = with_group_totals(edges, ["node"], "root", least=(F.min, "root"))
    src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(adjacency, src_node, F.col("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("own")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter(
        (F.col("least") < F.col("own")) & (F.col("degree") > 1)
    ).isEmpty()


def find_tile_roots(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable id for each row, then each column, of an adjacency matrix tile.

    Connecting each id to this root preserves the tile's connectivity with one edge per id.
    """
    ids, node_idx = np.unique(np.concatenate([row_ids, col_ids]), return_inverse=True)
    i, j = np.nonzero(adjacency)
    return ids[
        _find_component_roots(len(ids), node_idx[i], node_idx[len(row_ids) + j])[
            node_idx
        ]
    ]


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent
