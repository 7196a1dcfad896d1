"""Iterative graph algorithms over links between videos. Every iteration is checkpointed."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import SkewAwareLookup, broadcast_if_small, lookup_join
from reelkin.operators.links import canonicalize_pair, mirror_pairs
from reelkin.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    materialize_scratch_table,
)

_FRONTIERS_PER_TABLE = 8


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_local_edges: int = 500_000
) -> DataFrame:
    """Label each node ``id`` with the minimum id and the size of its connected component.

    Each iteration merges every node into its lowest-hashed neighbor, using a new seed. This
    contracts any graph by a constant factor, so even a long chain takes only a logarithmic number
    of iterations. Once at most ``max_local_edges`` edges remain, a single task labels the rest.
    """
    leader_maps = []
    edges = checkpoint(edges.select("id_a", "id_b"))
    for seed in count():
        leader_maps.append(
            materialize_scratch_table(_lowest_hashed_neighbor(edges, seed))
        )
        relabeled = _map_to_leaders(
            _map_to_leaders(edges, "id_a", leader_maps[-1]), "id_b", leader_maps[-1]
        )
        contracted = relabeled.filter("id_a <> id_b").select(
            *canonicalize_pair("id_a", "id_b")
        )
        edges, edge_count = checkpoint_with_count(contracted.distinct())
        if edge_count <= max_local_edges:
            break

    leaders = edges.coalesce(1).mapInArrow(_label_components, leader_maps[-1].schema)
    for leader_map in reversed(leader_maps):
        leaders = materialize_scratch_table(
            _map_to_leaders(leader_map, "leader", leaders)
        )
    components = leaders.groupBy("leader").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    labeled = nodes.select("id").join(
        lookup_join(leaders, components, "leader"), "id", "left"
    )
    return labeled.selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1L) AS group_size",
    )


def pagerank(
    nodes: DataFrame, links: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(id, pagerank)`` after ``steps`` power iterations from a uniform distribution.

    Dangling nodes distribute their rank evenly over all nodes. That contribution and the
    teleportation term are the same for every node, so they are tracked as a scalar, not as rows.
    """
    graph = _AdjacencyList(nodes, links)
    ranks = graph.rows.select("id", F.lit(1 / max(graph.count, 1)).alias("pagerank"))
    # Each node sends itself a zero contribution, so nodes without incoming links are retained.
    recipients = F.posexplode(F.array_prepend("targets", F.col("id"))).alias(
        "place", "id"
    )
    contribution = (damping * F.try_divide("pagerank", F.size("targets"))).alias(
        "share"
    )
    incoming_sum = F.expr("sum(if(place > 0, share, 0)) AS received")
    total = F.sum("received")
    with SkewAwareLookup(graph.rows, "id") as adjacency:
        for _ in range(steps if graph.count else 0):
            messages = adjacency.join(ranks, size=graph.bytes_for(graph.count)).select(
                contribution, recipients
            )
            received, metrics = checkpoint_with_metrics(
                messages.groupBy("id").agg(incoming_sum), total=total
            )
            base_rank = (1 - metrics["total"]) / graph.count
            ranks = received.select(
                "id", (F.col("received") + base_rank).alias("pagerank")
            )
    return ranks


def shortest_hop_counts(
    sources: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each node's minimum ``hops`` from any source, breaking ties by lowest ``start_id``.

    Runs a breadth-first search until the frontier is empty. Unreachable nodes get nulls.
    """
    graph = _AdjacencyList(nodes, links)
    frontier, frontier_count = checkpoint_with_count(
        sources.selectExpr("id", "0 AS hops", "id AS start_id")
    )
    visited, visited_count = frontier, frontier_count
    agg_exprs = (F.min("hops") + 1).alias("hops"), F.min("start_id").alias("start_id")
    with SkewAwareLookup(graph.rows, "id") as adjacency:
        for step in count(1):
            messages = adjacency.join(frontier, size=graph.bytes_for(frontier_count))
            candidates = (
                messages.withColumn("id", F.explode("targets"))
                .groupBy("id")
                .agg(*agg_exprs)
            )
            visited_lookup = broadcast_if_small(visited, graph.bytes_for(visited_count))
            frontier, frontier_count = checkpoint_with_count(
                candidates.join(visited_lookup, "id", "left_anti")
            )
            if not frontier_count:
                break
            visited, visited_count = (
                visited.unionByName(frontier),
                visited_count + frontier_count,
            )
            if step % _FRONTIERS_PER_TABLE == 0:
                visited = materialize_scratch_table(visited.hint("rebalance"))
    return nodes.select("id").join(visited, "id", "left")


class _AdjacencyList:
    """One row per node with a ``targets`` array, bounded by the length of its neighbor list."""

    def __init__(self, nodes: DataFrame, links: DataFrame) -> None:
        links_and_nodes = links.unionByName(
            nodes.select("id"), allowMissingColumns=True
        )
        self.rows, metrics = checkpoint_with_metrics(
            links_and_nodes.groupBy("id").agg(
                F.collect_list("neighbor_id").alias("targets")
            ),
            count=F.count("*"),
            longest_id=F.max(F.octet_length("id")),
        )
        self.count: int = metrics["count"]
        self._row_bytes = 2 * (metrics["longest_id"] or 0) + 32

    def bytes_for(self, node_count: int) -> int:
        """Return an upper bound on the size in bytes of a state table with ``node_count`` rows."""
        return node_count * self._row_bytes


def _lowest_hashed_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(id, leader)`` for every node with an edge. A node may be its own leader."""
    node_hash, neighbor_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("id", "neighbor_id")
    )
    candidate = F.when(neighbor_hash < node_hash, F.col("neighbor_id")).otherwise(
        F.col("id")
    )
    leader = F.min_by(candidate, F.least(node_hash, neighbor_hash)).alias("leader")
    return mirror_pairs(edges).groupBy("id").agg(leader)


def _map_to_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their leaders, leaving unmatched ids unchanged."""
    joined = lookup_join(
        df, leaders.select("id", "leader").toDF(column, "_next"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the components of a small graph by hooking and pointer jumping."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    endpoints = [batch[name] for name in ("id_a", "id_b") for batch in edge_batches]
    encoded = pa.concat_arrays(endpoints).dictionary_encode()
    edges = np.asarray(encoded.indices).reshape(2, -1)
    leader = np.arange(len(encoded.dictionary))
    while (leader[edges[0]] != leader[edges[1]]).any():
        np.minimum.at(leader, leader[edges].max(axis=0), leader[edges].min(axis=0))
        while (leader != leader[leader]).any():
            leader = leader[leader]
    yield pa.record_batch(
        {"id": encoded.dictionary, "leader": encoded.dictionary.take(leader)}
    )
