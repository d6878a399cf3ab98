"""Connected components by iterative graph contraction.

Each iteration merges the nodes connected within a batch of edges into a leader node, relabels the edges and drops
self-loops. Leaders are chosen with a new hash seed in every iteration, which shrinks any graph by a constant factor
on average (Bögeholz, Brand and Todor, 2020). Edges are never grouped by node, so high-degree nodes cause no skew.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.operators.keyed import join_lookup
from candleworks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges (`a`, `b`) with its component's minimum node as `component`, and its `size`.

    The edges are read several times, so materialize them first if they are expensive to compute.
    """
    labels = (
        edges.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .withColumn("label", F.col("node"))
    )
    for seed in count():
        leaders = materialize(_find_leaders(edges, seed))
        labels = _relabel_nodes(labels, "label", leaders)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        edges = materialize(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels, components, ["label"], "inner").drop("label")


def _relabel_nodes(rows: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace nodes with their leaders. Components that are already fully contracted have none and keep their label."""
    joined = rows.join(leaders.toDF(node_col, "_leader"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash that it is connected to within any one batch."""
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS hash_a", f"xxhash64(b, {seed}) AS hash_b"
        )
        .mapInPandas(_find_batch_leaders, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(F.expr(f"min(struct(xxhash64(leader, {seed}), leader)).leader AS leader"))
    )


def _find_batch_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for edges in batches:
        endpoints = np.concatenate([edges.a, edges.b])
        hashes = np.concatenate([edges.hash_a, edges.hash_b])
        nodes = pd.Index(pd.unique(endpoints[np.argsort(hashes)]))
        parent = np.arange(len(nodes))
        union_components(parent, nodes.get_indexer(edges.a), nodes.get_indexer(edges.b))
        yield pd.DataFrame({"node": nodes, "leader": nodes[parent]})


def union_components(parent: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into the union-find array `parent` in place, mapping each node to its component's minimum node."""
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
