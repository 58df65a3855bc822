"""Check that block-based search finds every neighbour while shuffling few pairs into tiles."""

import logging
import math

import pyarrow as pa
import pytest

from gamekin.functions.distances import SearchConfig
from gamekin.functions.sieve import find_prefiltered_neighbours
from gamekin.operators.blocks import _select_low_norm_candidates
from gamekin.session import settings_applied
from tests.test_neighbours import assert_exact_neighbours, create_items_df
from tests.test_tile_search import TILE_SCHEMA, run_tile_search
from tests.vectors import (
    SEARCHES,
    Item,
    make_random_items,
    make_themed_items,
    normalize_items,
)

SMALL_TILES = {"spark.gamekin.search.tileRows": "48"}


def run_sieve(items, radii, config):
    rows = [
        {
            **item._asdict(),
            "radius": radii.get(item.id, config.radius),
            "digest": hash(repr((item.terms, item.weights))),
            "kind": hash(repr(item[2:])),
            "is_query": is_query,
            "cell": item.id,
        }
        for is_query in (False, True)
        for item in sorted(
            items, key=lambda item: item.id, reverse=config.larger_id_first
        )
    ]
    rows = pa.RecordBatch.from_pylist(
        rows, TILE_SCHEMA.append(pa.field("cell", pa.int64()))
    )
    return sorted(
        (
            row["space"],
            row["id"],
            entry["neighbour"],
            entry["distance"],
            entry["shared"],
        )
        for batch in find_prefiltered_neighbours(rows, config, ["space"])
        for row in batch.to_pylist()
        for entry in row["found"]
    )


@pytest.mark.parametrize("surplus", [0, 0.1, 100, math.inf])
@pytest.mark.parametrize("kind", [kind for kind in SEARCHES if SEARCHES[kind].k])
def test_prefilter_preserves_all_neighbours_for_any_radius_margin(kind, surplus):
    config = SEARCHES[kind]
    items = make_themed_items(1500, seed=kind)
    items += [
        item._replace(space="s", id=1500 + item.id)
        for item in make_random_items(900, seed=kind)
    ]
    items = normalize_items(items) if config.cosine else items
    expected = run_tile_search(items, items, config)
    radii = {}
    for _, query_id, _, distance, _ in sorted(expected, key=lambda row: row[3]):
        radii[query_id] = min(distance + surplus, config.radius)
    assert run_sieve(items, radii, config) == expected


def test_high_dimensional_vectors_are_not_shuffled_to_every_tile(spark, caplog):
    def expand_terms(item):
        terms = [12 * term + offset for term in item.terms for offset in range(12)]
        return Item(
            "s", item.id, terms, [w for w in item.weights for _ in range(12)], [], None
        )

    items = [expand_terms(item) for item in make_themed_items(400, seed=1)]
    with settings_applied(spark, SMALL_TILES), caplog.at_level(
        logging.DEBUG, "gamekin.operators"
    ):
        assert_exact_neighbours(spark, items, items, SearchConfig(3))
    assert sum(record.args[0] for record in caplog.records) < len(items) ** 2 / 3


def test_low_norm_candidate_count_is_bounded_for_unit_vectors(spark):
    items = normalize_items(make_themed_items(400, seed=1))
    config = SEARCHES["cosine"]
    assert _select_low_norm_candidates(
        create_items_df(spark, items), config, ["space"]
    ).count() == 8 * (config.k + 1)
