"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.batches import Batches, map_batches
from signalyard.sources.scratch import materialize

EDGES_SCHEMA = "a bigint, b bigint"

# The graph is contracted with joins until at most this many edges remain, then finished in a single task.
EDGE_LIMIT_SETTING = "spark.signalyard.llm.maxLinksInTask"
DEFAULT_EDGE_LIMIT = 500_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return `node, component` for every node with an edge to another node; `component` is a member's id.

    Each contraction relabels every node with the lowest-ranked of itself and its neighbours under a random ranking.
    This shrinks any graph, including long chains, by a constant factor, and a high-degree node costs only a
    partial aggregation.
    """
    edges = materialize(edges.filter(F.col("a") != F.col("b")))
    if edges.count() <= int(
        edges.sparkSession.conf.get(EDGE_LIMIT_SETTING, str(DEFAULT_EDGE_LIMIT))
    ):
        return materialize(
            map_batches(
                edges.coalesce(1),
                _label_remaining_components,
                "node bigint, component bigint",
            )
        )

    def rank_node(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("rank"),
            F.col(col_name).alias("node"),
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    labels = materialize(
        symmetric_edges.groupBy("a").agg(
            F.min(F.least(rank_node("a"), rank_node("b")))["node"].alias("name")
        )
    )
    relabelled_edges = edges.join(labels.toDF("a", "new_a"), "a").join(
        labels.toDF("b", "new_b"), "b"
    )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    contracted_components = connected_components(
        relabelled_edges.select(*endpoints).distinct(), seed + 1
    )
    labelled_nodes = labels.toDF("node", "name").join(
        contracted_components.toDF("name", "component"), "name", "left"
    )
    return materialize(
        labelled_nodes.select(
            "node", F.coalesce("component", "name").alias("component")
        )
    )


def build_spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges from `a` to `b` to at most one edge per node, preserving the connected components."""
    nodes, roots = find_component_roots(a, b)
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def find_component_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and, for each one, the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = node_indices.reshape(2, len(a))
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def _label_remaining_components(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        nodes, roots = find_component_roots(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})
