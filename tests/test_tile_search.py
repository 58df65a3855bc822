"""Tests for neighbour search within a single tile, without Spark."""

import math
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamekin.functions.distances import SearchConfig
from gamekin.functions.tile_search import Tile, find_tile_neighbours
from tests import brute_force
from tests.vectors import SEARCHES, Item, make_themed_items, normalize_items

TILE_SCHEMA = pa.schema(
    {
        "space": pa.string(),
        "id": pa.int64(),
        "terms": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
        "groups": pa.list_(pa.int64()),
        "owner": pa.string(),
        "radius": pa.float64(),
        "digest": pa.int64(),
        "kind": pa.int64(),
        "is_query": pa.bool_(),
    }
)

item_attributes = st.tuples(
    st.dictionaries(
        st.integers(0, 400), st.sampled_from([0.0, 0.5, 1.0, -2.0, 3.25]), max_size=6
    ),
    st.sets(st.integers(0, 3)),
    st.sampled_from([None, "a", "a", "a", "b", "c"]),
)
items = st.lists(item_attributes, min_size=2, max_size=60).map(
    lambda attributes: [
        Item("s", item_id, list(vector), list(vector.values()), list(groups), owner)
        for item_id, (vector, groups, owner) in enumerate(attributes)
    ]
)
searches = st.builds(
    SearchConfig,
    k=st.integers(1, 6),
    radius=st.sampled_from([math.inf, 2.0, 0.0, -1.0]),
    bonus=st.sampled_from([0.0, 3.0]),
    additive=st.booleans(),
    per_owner=st.sampled_from([None, 1, 2]),
    larger_id_first=st.booleans(),
)


def run_tile_search(queries, candidates, config):
    rows = [
        {
            **item._asdict(),
            "radius": config.radius,
            "digest": hash(repr((item.terms, item.weights))),
            "kind": hash(repr(item[2:])),
            "is_query": is_query,
        }
        for side, is_query in ((queries, True), (candidates, False))
        for item in side
    ]
    batches = find_tile_neighbours(
        pa.Table.from_pylist(rows, TILE_SCHEMA), config, ["space"]
    )
    return sorted(
        (
            row["space"],
            row["id"],
            entry["neighbour"],
            entry["distance"],
            entry["shared"],
        )
        for batch in batches
        for row in batch.to_pylist()
        for entry in row["found"]
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(items, searches)
def test_tile_search_matches_brute_force(all_items, config):
    queries = all_items[1:]
    candidates = all_items[:-1]
    expected = brute_force.neighbours(queries, candidates, config)
    assert run_tile_search(queries, candidates, config) == sorted(expected)


@pytest.mark.parametrize("kind", SEARCHES)
def test_pruning_large_tile_preserves_all_neighbours(kind):
    config = SEARCHES[kind]
    all_items = make_themed_items(3000, seed=kind)
    all_items = normalize_items(all_items) if config.cosine else all_items
    queries = all_items[:140]
    expected = brute_force.neighbours(queries, all_items, config)
    assert run_tile_search(queries, all_items, config) == sorted(expected)


def test_empty_queries_or_candidates_return_no_neighbours():
    sample_items = make_themed_items(3, seed=1)
    assert (
        run_tile_search(sample_items, [], SearchConfig(k=1))
        == run_tile_search([], sample_items, SearchConfig(k=1))
        == []
    )


def test_preserves_small_distances_between_large_norm_vectors():
    weights = [[1e7 / 3, 1e6 / 7, delta] for delta in (0.0, 0.0, 0.000004)]
    near_duplicates = [
        Item("s", n, [1, 2, 3], values, [], None) for n, values in enumerate(weights)
    ]
    expected = [("s", 0, 1, 0.0, 0), ("s", 0, 2, 0.000004, 0)]
    assert (
        run_tile_search(near_duplicates[:1], near_duplicates, SearchConfig(k=2))
        == expected
    )


def test_distances_equal_after_rounding_are_tied():
    norms = {0: 0.0, 1: 1.0000001, 2: 1.0000004}
    collinear_items = [
        Item("s", item_id, [1], [norm], [], None) for item_id, norm in norms.items()
    ]
    assert run_tile_search(collinear_items[:1], collinear_items, SearchConfig(k=1)) == [
        ("s", 0, 2, 1.0, 0)
    ]


@pytest.mark.parametrize("arguments", [{"k": 0}, {"bonus": -1.0}, {"per_owner": 2}])
def test_rejects_invalid_search_config(arguments):
    with pytest.raises(ValueError):
        SearchConfig(**arguments)


def test_bonus_widens_search_only_for_eligible_pairs():
    items = [
        Item("s", n, [1], [n / 128], [0] if n < 30 else [], None) for n in range(300)
    ]
    config = SearchConfig(3, bonus=3.0)
    with patch.object(
        Tile, "ranked", autospec=True, side_effect=Tile.ranked
    ) as ranked_spy:
        actual = run_tile_search(items[:30], items, config)
    assert sorted(actual) == sorted(brute_force.neighbours(items[:30], items, config))
    assert sum(len(call.args[1].query) for call in ranked_spy.call_args_list) < 30 * 32
