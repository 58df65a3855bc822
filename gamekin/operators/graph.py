"""Graph algorithms as iterative joins. Edges have `space` columns, a `source` and a `target`."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from gamekin.sources.workspace import materialize

# Number of iterations after which the result is materialized to truncate the query plan.
_STEPS_PER_PLAN = 5
# Number of edges that one task contracts at a time.
EDGES_PER_PARTITION = 250_000


def connected_components(
    edges: DataFrame,
    space: Sequence[str],
    edges_per_partition: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by one of its nodes.

    Each iteration hash-partitions the edges, merges every node into the lowest-hash node reachable
    within a partition, and contracts the graph. Node hashes are reseeded each time, so the number
    of iterations is logarithmic even for long chains (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). `edges` should be materialized.
    """
    space, endpoints, mappings = list(space), ["source", "target"], []
    labels = edges.select(*space, *endpoints).toDF(*space, "node", "component").limit(0)
    schema = labels.withColumn("rank", xxhash64("node")).schema

    def contract_partition(partition: pa.Table) -> pa.Table:
        return _find_local_components(partition, space)

    while n_edges := edges.count():
        ranks = {
            f"{name}_rank": xxhash64(name, lit(len(mappings))) for name in endpoints
        }
        partition_id = pmod(
            xxhash64(*endpoints), lit(n_edges // edges_per_partition + 1)
        )
        mapping = materialize(
            edges.withColumns({**ranks, "piece": partition_id})
            .groupBy("piece", *space)
            .applyInArrow(contract_partition, schema)
            .groupBy("node", *space)
            .agg(min_by("component", "rank").alias("component"))
        )
        mappings.append(mapping)
        for endpoint in endpoints:
            edges = edges.join(
                mapping.withColumnRenamed("node", endpoint), [endpoint, *space]
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(edges.where(col("source") != col("target")).distinct())

    for mapping in reversed(mappings):
        final_labels = labels.toDF(*space, "component", "final")
        labels = mapping.join(final_labels, ["component", *space], "left").select(
            *space, "node", coalesce("final", "component").alias("component")
        )
    return labels


def page_rank(
    adjacency: DataFrame, space: Sequence[str], n_iter: int, damping: float
) -> DataFrame:
    """Compute each `node`'s `rank` (scaled to a mean of 1) and in-degree (`n_incoming`).

    `adjacency` is a materialized table of every `node` with a short, non-empty array of `targets`.
    Each of the `n_iter` iterations is one shuffle with partial aggregation, so nodes with a high
    in-degree do not cause skew.
    """
    node_keys = ["node", *space]
    ranked = adjacency.withColumn("rank", lit(1.0))
    for iteration in range(1, n_iter + 1):
        contribution = (col("rank") / size("targets")).alias("share")
        incoming = (
            ranked.select(*space, contribution, explode("targets").alias("node"))
            .groupBy(*node_keys)
            .agg(F.sum("share").alias("received"), F.count("*").alias("n_incoming"))
        )
        if iteration % _STEPS_PER_PLAN == 0:
            incoming = materialize(incoming)
        ranked = adjacency.join(incoming.hint("merge"), node_keys, "left").withColumn(
            "rank", 1 - damping + damping * zeroifnull("received")
        )
    return ranked.select(
        *space, "node", "rank", zeroifnull("n_incoming").alias("n_incoming")
    )


def compute_shortest_paths(
    adjacency: DataFrame, seeds: DataFrame, space: Sequence[str]
) -> DataFrame:
    """Run a breadth-first search from the nodes in `seeds`.

    Returns each reachable `node` with its distance in `hops` and its nearest seed as `start` (the
    smallest on ties). `adjacency` is a materialized table of nodes, each with a short array of
    `targets`.
    """
    node_keys = ["node", *space]
    visited = frontier = materialize(
        seeds.withColumns({"start": col("node"), "hops": lit(0)})
    )
    for hops in count(1):
        if frontier.isEmpty():
            break
        frontier = materialize(
            adjacency.join(frontier, node_keys)
            .select(*space, "start", explode("targets").alias("node"))
            .groupBy(*node_keys)
            .agg(F.min("start").alias("start"), lit(hops).alias("hops"))
            .join(visited, node_keys, "left_anti")
        )
        visited = visited.unionByName(frontier)
        if hops % _STEPS_PER_PLAN == 0:
            visited = materialize(visited.hint("rebalance"))
    return visited


def resolve_link_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `source` to the end of its chain, assuming at most one outgoing edge per node.

    `end` is the first node without an outgoing edge or, if `in_cycle`, the smallest node of the
    cycle that the path enters. Uses pointer jumping: each iteration doubles the length of the
    unresolved paths, until they are longer than any acyclic path can be.
    """
    paths = materialize(edges.withColumns({"least": col("target"), "open": lit(True)}))
    path_length, n_edges = 1, paths.count()
    while path_length <= n_edges and not paths.where("open").isEmpty():
        successors = paths.select(
            col("source").alias("target"),
            struct("target", "least", "open").alias("next"),
        )
        paths = materialize(
            paths.join(successors, "target", "left").select(
                "source",
                coalesce("next.target", "target").alias("target"),
                least("least", "next.least").alias("least"),
                coalesce("next.open", lit(False)).alias("open"),
            )
        )
        path_length *= 2
    cycles = paths.where("open").select("source", "least").toDF("target", "end")
    return paths.join(cycles, "target", "left").select(
        "source", coalesce("end", "target").alias("end"), col("open").alias("in_cycle")
    )


def _find_local_components(edges: pa.Table, space: list[str]) -> pa.Table:
    """Map each node to the lowest-rank node it is connected to within one partition of edges."""
    nodes = pa.chunked_array([*edges["source"].chunks, *edges["target"].chunks])
    ranks = np.concatenate(
        [edges["source_rank"].to_numpy(), edges["target_rank"].to_numpy()]
    )
    ranks, first_idx, node_idx = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    endpoints = node_idx.reshape(2, -1)
    parent = np.arange(len(ranks))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    space_columns = {name: edges[name].take(first_idx % len(edges)) for name in space}
    labels = {"node": nodes.take(first_idx), "component": nodes.take(first_idx[parent])}
    return pa.table({**space_columns, **labels, "rank": ranks[parent]})
