"""Tests that all-pairs neighbour search is exact and does not shuffle vectors into tiles."""

import logging
import math
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings

from gamekin.functions import term_sweep
from gamekin.functions.distances import SearchConfig
from gamekin.functions.sparse import SparseRows
from gamekin.operators import self_search
from gamekin.operators.self_search import _build_blocks, _build_tile, _deserialize_table
from gamekin.session import settings_applied
from gamekin.sources.workspace import materialize
from tests import brute_force, test_tile_search
from tests.test_blocks import SMALL_TILES
from tests.test_neighbours import SPACE_KEYS, assert_exact_neighbours, create_items_df
from tests.test_tile_search import TILE_SCHEMA, run_tile_search
from tests.vectors import SEARCHES, Item, make_random_items, make_themed_items

SEARCH_KINDS = ["plain", "bonus", "additive", "varied"]


def run_sweep(items, config, radii):
    rows = [
        {
            **item._asdict(),
            "radius": radii.get(item.id, config.radius),
            "digest": hash(repr((item.terms, item.weights))),
            "kind": hash(repr(item[2:])),
        }
        for item in items
    ]
    rows = pa.Table.from_pylist(rows, TILE_SCHEMA).drop_columns("is_query")
    return sorted(
        (
            row["space"],
            row["id"],
            entry["neighbour"],
            entry["distance"],
            entry["shared"],
        )
        for batch in term_sweep.find_neighbours_by_sweep(
            _build_tile(rows, rows, config), config, SPACE_KEYS
        )
        for row in batch.to_pylist()
        for entry in row["found"]
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(test_tile_search.items, test_tile_search.searches)
def test_sweep_with_small_limits_matches_brute_force(items, config):
    limits = {
        "_WIDTH": 4,
        "_COMMON": 3,
        "_RARE_PAIRS": 2,
        "_MOST_WAITING": 50,
        "_MOST_RANKED": 12,
    }
    with patch.multiple(term_sweep, **limits):
        actual = run_sweep(items, config, {})
    assert actual == sorted(brute_force.neighbours(items, items, config))


@pytest.mark.parametrize("surplus", [0, 0.1, 100, math.inf])
@pytest.mark.parametrize("kind", SEARCH_KINDS)
def test_sweep_is_exact_for_tight_and_loose_radii(kind, surplus):
    config = SEARCHES[kind]
    items = make_themed_items(1500, seed=kind)
    items += [
        item._replace(space="s", id=1500 + item.id)
        for item in make_random_items(900, seed=kind)
    ]
    expected = run_tile_search(items, items, config)
    radii = {
        row[1]: row[3] + surplus for row in sorted(expected, key=lambda row: row[3])
    }
    assert run_sweep(items, config, radii) == expected


def test_comparisons_per_query_do_not_grow_with_tile_size():
    def comparisons_per_query(n_items):
        with patch.object(
            SparseRows, "dots", autospec=True, side_effect=SparseRows.dots
        ) as dots_spy:
            run_sweep(make_themed_items(n_items, seed=1), SEARCHES["plain"], {})
        return sum(len(call.args[1]) for call in dots_spy.call_args_list) / n_items

    assert comparisons_per_query(16_000) < 1.5 * comparisons_per_query(2_000)


@pytest.mark.parametrize("kind", SEARCH_KINDS)
def test_self_search_is_exact_without_tile_shuffle(spark, caplog, kind):
    items = make_random_items(200, seed=kind)
    items += [
        item._replace(id=200 + item.id) for item in make_themed_items(400, seed=kind)
    ]
    with settings_applied(spark, SMALL_TILES), caplog.at_level(
        logging.DEBUG, "gamekin.operators"
    ):
        assert_exact_neighbours(spark, items, items, SEARCHES[kind])
    assert sum(record.args[0] for record in caplog.records) == 0


def test_blocking_colocates_similar_items_and_splits_large_groups(spark):
    items = [Item("s", n, [1, 10 + n // 8], [0.5, 6.0], [], None) for n in range(400)]
    items += [Item("s", n, [1], [0.5], [], None) for n in range(400, 1000)]
    with settings_applied(spark, SMALL_TILES):
        table = _build_blocks(
            create_items_df(spark, items), SearchConfig(5), SPACE_KEYS
        )[0].toArrow()
    blocks = [
        _deserialize_table(parts)["id"].to_pylist()
        for parts in zip(table["short"], table["long"])
    ]
    assert sorted(n for block in blocks for n in block) == list(range(1000))
    assert sum(len({n // 8 for n in block if n < 400}) for block in blocks) == 50
    assert max(map(len, blocks)) < 300


def test_initial_neighbour_search_runs_one_task_per_block(spark):
    materialize_patch = patch.object(
        self_search, "materialize", side_effect=materialize
    )
    with settings_applied(spark, SMALL_TILES), materialize_patch as materialize_spy:
        self_search.find_all_neighbour_lists(
            create_items_df(spark, make_themed_items(1200, seed=1)),
            SearchConfig(3),
            SPACE_KEYS,
        )
    initial_rows = (
        materialize_spy.call_args.args[0]
        .selectExpr("block", "spark_partition_id() AS task")
        .collect()
    )
    partition_ids = [row.task for row in initial_rows if row.block is not None]
    assert len(set(partition_ids)) == len(partition_ids) == 10
