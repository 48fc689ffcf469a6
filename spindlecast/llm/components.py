"""Distributed connected components for graphs that need not fit on one machine.

Each task first reduces its local edges to star graphs. Each iteration then merges every node into
its lowest-ranked neighbour and drops self-loops, until no edges remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.workers import Batches, map_batches
from spindlecast.operators.skew import LookupTable, look_up
from spindlecast.sources.workspace import checkpointed

EDGE_SCHEMA = "hub long, node long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on index pairs in place. ``roots`` maps each index to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``.

    ``nodes`` has one row per node. ``edges`` has undirected edges between ``hub`` and ``node``.
    """
    contractions = _contract_graph(edges)
    if not contractions:
        return nodes.withColumn("component_id", F.col("first_id"))
    roots = contractions.pop()
    for contraction in reversed(contractions):
        resolved_df = roots.onto(
            contraction.answers.selectExpr("node AS origin", "leader AS node")
        )
        roots = LookupTable(
            resolved_df.selectExpr("origin AS node", "nvl(leader, node) AS leader"),
            "node",
        )
    nodes_with_roots = roots.onto(nodes)
    component_ids = (
        nodes_with_roots.filter(F.col("leader").isNotNull())
        .groupBy("leader")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled_df = look_up(
        nodes_with_roots.withColumn("leader", F.coalesce("leader", "node")),
        component_ids,
        "leader",
    )
    return labelled_df.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    ).drop("leader")


def _contract_graph(edges: DataFrame) -> list[LookupTable]:
    """Contract all edges, and return each iteration's mapping from ``node`` to ``leader``."""
    contractions = []
    while True:
        distinct_edges = edges.filter("hub != node").distinct()
        edges = checkpointed(
            map_batches(distinct_edges, _build_star_edges, EDGE_SCHEMA)
        )
        if edges.isEmpty():
            return contractions
        hub_is_leader = _node_priority("hub", len(contractions)) < _node_priority(
            "node", len(contractions)
        )
        endpoints = edges.select(
            F.when(hub_is_leader, F.col("hub"))
            .otherwise(F.col("node"))
            .alias("leader"),
            F.explode(F.array("hub", "node")).alias("node"),
        )
        leader = F.min_by("leader", _node_priority("leader", len(contractions))).alias(
            "leader"
        )
        contractions.append(LookupTable(endpoints.groupBy("node").agg(leader), "node"))
        partly_relabelled = (
            contractions[-1].onto(edges).selectExpr("hub AS node", "leader AS other")
        )
        relabelled = contractions[-1].onto(partly_relabelled)
        edges = relabelled.selectExpr(
            "least(leader, other) AS hub", "greatest(leader, other) AS node"
        )


def _node_priority(node_col: str, iteration: int) -> Column:
    """Rank nodes by id, which collapses a star in one step, or by hash on every third iteration.

    The pseudorandom order shortens chains by a constant factor, which keeps the number of
    iterations logarithmic.
    """
    return (
        F.xxhash64(F.lit(iteration), node_col)
        if iteration % 3 == 2
        else F.col(node_col)
    )


def _build_star_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = np.stack([batch["hub"].to_numpy(), batch["node"].to_numpy()])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *indices.reshape(2, -1))
        is_leaf = roots != np.arange(len(nodes))
        yield pa.record_batch({"hub": nodes[roots[is_leaf]], "node": nodes[is_leaf]})
