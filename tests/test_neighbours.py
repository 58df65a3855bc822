"""Tests that distributed neighbour search matches brute force for every search strategy."""

import logging
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from gamekin.functions.distances import SearchConfig
from gamekin.operators.champions import search_champion_lists
from gamekin.operators.lists import FAN_IN
from gamekin.operators.neighbours import nearest, within_radius
from gamekin.operators.term_index import TermIndex
from gamekin.operators.tiles import Grid
from gamekin.session import settings_applied
from gamekin.sources.workspace import materialize
from tests import brute_force
from tests.support import LARGE_DATA_SETTINGS, collect_rows
from tests.vectors import (
    ITEM_SCHEMA,
    SEARCHES,
    Item,
    make_random_items,
    make_themed_items,
    normalize_items,
)

SPACE_KEYS = ["space"]
SEARCH_STRATEGY_SETTINGS = {
    "scan": {"spark.gamekin.search.tileRows": "48"},
    "index": LARGE_DATA_SETTINGS,
}


def create_items_df(spark, items):
    return materialize(spark.createDataFrame(items, ITEM_SCHEMA))


def assert_exact_neighbours(spark, queries, candidates, config):
    search_fn = nearest if config.k else within_radius
    queries_df = create_items_df(spark, queries)
    candidates_df = (
        queries_df if candidates is queries else create_items_df(spark, candidates)
    )
    result_df = search_fn(queries_df, candidates_df, config, SPACE_KEYS)
    order_by = ["rn"] if config.k else ["distance", desc("neighbour")]
    result_df = result_df.repartition(1).sortWithinPartitions("id", *order_by)
    expected = brute_force.neighbours(queries, candidates, config)
    assert (
        collect_rows(result_df.select("space", "id", "neighbour", "distance", "shared"))
        == expected
    )


@pytest.mark.parametrize("route", SEARCH_STRATEGY_SETTINGS)
@pytest.mark.parametrize("kind", SEARCHES)
def test_search_matches_brute_force(spark, kind, route):
    config = SEARCHES[kind]
    items = make_random_items(200, seed=kind)
    items += [
        item._replace(id=200 + item.id) for item in make_themed_items(200, seed=kind)
    ]
    items = normalize_items(items) if config.cosine else items
    with settings_applied(spark, SEARCH_STRATEGY_SETTINGS[route]):
        assert_exact_neighbours(spark, items[:170] + items[200:], items[20:], config)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("kind", ["additive", "varied"])
def test_neighbour_lists_reused_for_duplicates_are_exact(spark, kind):
    items = make_random_items(200, seed=kind)
    assert_exact_neighbours(spark, items, items, SEARCHES[kind])


@pytest.mark.usefixtures("as_if_large")
def test_only_two_of_many_identical_queries_are_searched(spark, caplog):
    duplicates = [Item("s", item_id, [1], [1.0], [], None) for item_id in range(300)]
    with caplog.at_level(logging.DEBUG, "gamekin.operators.tiles"):
        assert_exact_neighbours(spark, duplicates, duplicates, SearchConfig(3))
    assert sum(record.args[0] for record in caplog.records) == 2 * 4


def test_neighbour_lists_from_many_tiles_are_merged_in_stages(spark):
    items = make_themed_items(600, seed=2)
    with settings_applied(spark, {"spark.gamekin.search.tileRows": "4"}):
        grid = Grid.of_spaces(
            create_items_df(spark, items[:3]), create_items_df(spark, items), SPACE_KEYS
        )
        assert grid.most_slots > 2 * FAN_IN
        assert_exact_neighbours(spark, items[:3], items, SEARCHES["varied"])


@pytest.mark.usefixtures("as_if_large")
def test_index_finds_neighbours_without_shared_terms(spark):
    items = [Item("s", item_id, [item_id], [1.0], [], None) for item_id in range(60)]
    result_df = nearest(
        create_items_df(spark, items),
        create_items_df(spark, items),
        SearchConfig(2),
        SPACE_KEYS,
    )
    assert Counter(row.neighbour for row in result_df.collect()) == {
        59: 59,
        58: 59,
        57: 2,
    }


@pytest.mark.usefixtures("as_if_large")
def test_approximate_search_returns_full_lists_with_exact_distances(spark):
    config = SEARCHES["bonus"]
    items = make_random_items(200, seed=1)
    approx_rows = search_champion_lists(
        create_items_df(spark, items), config, SPACE_KEYS, recall=0.5
    ).collect()
    exact_rows = brute_force.neighbours(items, items, config)
    assert Counter(row.id for row in approx_rows) == Counter(
        row[1] for row in exact_rows
    )
    for row in approx_rows:
        assert row.distance == brute_force.distance(
            items[row.id], items[row.neighbour], config
        )


def test_index_prunes_duplicates_that_cannot_reach_top_k(spark):
    duplicates = [Item("s", item_id, [1], [1.0], [], None) for item_id in range(500)]
    vectors_df = create_items_df(spark, duplicates)
    index = TermIndex(
        vectors_df, vectors_df, SearchConfig(3), SPACE_KEYS, scan_copies=1
    )
    assert sorted(row.id for row in index.bands.collect()) == [496, 497, 498, 499]


@pytest.mark.usefixtures("as_if_large")
def test_comparisons_per_query_do_not_grow_with_unrelated_items(spark):
    def comparisons_per_query(n_series):
        items = [
            Item("s", item_id, [1, 2, 10 + item_id // 5], [0.5, 0.5, 6.0], [], None)
            for item_id in range(5 * n_series)
        ]
        vectors_df = create_items_df(spark, items)
        index = TermIndex(
            vectors_df, vectors_df, SearchConfig(radius=5.0), SPACE_KEYS, scan_copies=1
        )
        first_visits_df = index.first_band_visits()
        later_visits_df = index.later_band_visits()
        band_pairs_df = (
            first_visits_df.select("cell")
            .union(later_visits_df.select("cell"))
            .join(index.bands, "cell")
        )
        shard_pairs_df = index.shard_visits().select("cell").join(index.shards, "cell")
        return (band_pairs_df.count() + shard_pairs_df.count()) / len(items)

    assert comparisons_per_query(4000) == pytest.approx(
        comparisons_per_query(200), abs=2
    )
