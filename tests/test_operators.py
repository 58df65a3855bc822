"""Tests for graph, itemset, interval and set operators against pure Python reference results."""

import random
from itertools import combinations

import pytest

from gamekin.operators.graph import (
    connected_components,
    compute_shortest_paths,
    resolve_link_chains,
)
from gamekin.operators.intervals import count_points
from gamekin.operators.minhash import find_similar_set_pairs
from tests.support import assert_same_rows, collect_rows

EDGE_SCHEMA = "space string, source bigint, target bigint"


@pytest.mark.parametrize("piece_links", [25, 1000])
def test_connected_components_of_long_chain_star_and_pair(spark, piece_links):
    edges = [("a", n, n + 1) for n in range(300)] + [
        ("a", 1000, n) for n in range(1001, 1100)
    ]
    edges += [("b", 0, 1000)]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    components = {}
    for space, node, component in collect_rows(
        connected_components(edges_df, ["space"], piece_links)
    ):
        components.setdefault((space, component), set()).add(node)
    expected = [{0, 1000}, set(range(1000, 1100)), set(range(301))]
    assert sorted(components.values(), key=len) == expected
    assert all(component in nodes for (_, component), nodes in components.items())


def test_shortest_paths_are_directed_and_break_ties_by_min_start_node(spark):
    edges = [(n, n + 1) for n in range(2, 9)] + [(1, 3), (50, 1), (9, 2)]
    rows = [("s", source, [target]) for source, target in edges]
    adjacency_df = spark.createDataFrame(
        rows, "space string, node bigint, targets array<bigint>"
    )
    start_nodes_df = spark.createDataFrame(
        [("s", 1), ("s", 2)], "space string, node bigint"
    )
    paths_df = compute_shortest_paths(adjacency_df, start_nodes_df, ["space"]).select(
        "node", "hops", "start"
    )
    assert_same_rows(
        paths_df, [(1, 0, 1), (2, 0, 2)] + [(n, n - 2, 1) for n in range(3, 10)]
    )


def test_chains_resolve_to_terminal_node_or_min_cycle_node(spark):
    rng = random.Random(3)
    successors = {node: rng.randrange(130) for node in range(120)}
    successors |= {node: node + 1 for node in range(200, 270)} | {270: 240}
    successors |= {node: node + 1 for node in range(300, 400)}

    def resolve_chain(node):
        visited = []
        while node in successors and node not in visited:
            visited.append(node)
            node = successors[node]
        return (
            (min(visited[visited.index(node) :]), True)
            if node in successors
            else (node, False)
        )

    edges_df = spark.createDataFrame(
        list(successors.items()), "source bigint, target bigint"
    )
    assert_same_rows(
        resolve_link_chains(edges_df),
        [(node, *resolve_chain(node)) for node in successors],
    )


@pytest.mark.parametrize("n_links", [1, 2, 3, 4, 6, 9, 20])
def test_single_chain_resolves_to_terminal_node(spark, n_links):
    edges_df = spark.range(n_links).selectExpr("id AS source", "id + 1 AS target")
    assert_same_rows(
        resolve_link_chains(edges_df),
        [(node, n_links, False) for node in range(n_links)],
    )


@pytest.mark.parametrize("entry", [0, 17])
def test_single_cycle_is_detected_with_or_without_leading_chain(spark, entry):
    edges_df = spark.range(20).selectExpr(
        "id AS source", f"if(id < 19, id + 1, {entry}) AS target"
    )
    assert_same_rows(
        resolve_link_chains(edges_df), [(node, entry, True) for node in range(20)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_count_points_uses_inclusive_interval_bounds(spark):
    rng = random.Random(7)
    points = [(rng.choice("aab"), rng.randrange(100)) for _ in range(120)]
    starts = [(rng.choice("aabc"), rng.randrange(110)) for _ in range(60)]
    intervals = [
        (n, key, start, start + n % 4) for n, (key, start) in enumerate(starts)
    ]
    points_by_interval = {
        n: [
            value
            for point_key, value in points
            if point_key == key and start <= value <= end
        ]
        for n, key, start, end in intervals
    }
    counts_df = count_points(
        spark.createDataFrame(intervals, "id int, key string, start int, end int"),
        spark.createDataFrame(points, "key string, at int"),
        "key",
    )
    assert_same_rows(
        counts_df,
        [
            (n, len(values), min(values, default=None))
            for n, values in points_by_interval.items()
        ],
    )


def test_finds_similar_set_pairs_with_hundreds_of_duplicates(spark):
    rng = random.Random(9)
    sets = [set(range(10))] * 300 + [set(range(8)), set(range(7)), {99}, {99}]
    sets += [set(rng.sample(range(14), rng.randint(8, 12))) for _ in range(80)]
    rng.shuffle(sets)
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    rows = [(set_id, list(items)) for set_id, items in enumerate(sets)]
    pairs_df = find_similar_set_pairs(
        spark.createDataFrame(rows, "id bigint, items array<bigint>"), 0.8
    )
    assert_same_rows(pairs_df, expected)
