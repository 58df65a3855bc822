"""Check the similarity model's statistics and distances against the worked example."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from gamekin.plans.labels import build_game_labels
from gamekin.plans.model import Damping, SimilarityModel
from gamekin.session import settings_applied
from gamekin.settings import PRODUCTION, STRICT, TRIAL, Rules
from gamekin.sources.catalogue import Catalogue
from tests.support import assert_same_rows, get_executed_plan, collect_rows, source


@pytest.fixture(scope="module")
def model(catalogue):
    return SimilarityModel(catalogue)


def get_neighbour_lists(neighbours, channel):
    neighbours_by_game = {}
    for row in neighbours.where(col("devicetype") == channel).orderBy("rn").collect():
        neighbours_by_game.setdefault(row.game1, []).append((row.game2, row.distance))
    return neighbours_by_game


def get_term_statistics(model, channel):
    rows = model.statistics.where(col("devicetype") == channel).collect()
    return {row.term: (row.df, row.m, round(row.idf, 6)) for row in rows}


def test_statistics_include_minigames_untagged_games_and_unmatched_tags(model):
    desktop_stats = get_term_statistics(model, "Desktop")
    assert desktop_stats["slots"] == (7, 10, 0.318454)
    assert desktop_stats["cascade"] == desktop_stats["south"] == (4, 10, 0.788457)
    assert desktop_stats["nyxcasino"] == (2, 10, 1.299283)
    assert get_term_statistics(model, "Mobile")["slots"] == (4, 4, 0.0)


def test_neighbours_apply_bonus_once_and_break_ties_by_descending_id(model):
    neighbours = model.neighbours()
    distant_neighbours = [(7, 2.827698), (5, 3.02717), (4, 3.278793)]
    assert get_neighbour_lists(neighbours, "Desktop") == {
        1: [(2, -3.0), (3, -0.401434), *distant_neighbours],
        2: [(1, -3.0), (3, -0.401434), *distant_neighbours],
        3: [(2, -0.401434), (1, -0.401434), (4, 1.999484), (7, 2.149326), (5, 2.40572)],
        4: [(5, 1.33774), (3, 1.999484), (7, 2.71555), (2, 3.278793), (1, 3.278793)],
        5: [(4, 1.33774), (7, 2.40572), (3, 2.40572), (2, 3.02717), (1, 3.02717)],
        7: [(3, 2.149326), (5, 2.40572), (4, 2.71555), (2, 2.827698), (1, 2.827698)],
    }
    assert get_neighbour_lists(neighbours, "Mobile") == {
        2: [(10, -1.704169), (7, 1.969833)],
        7: [(10, 1.483598), (2, 1.969833)],
        10: [(2, -1.704169), (7, 1.483598)],
    }


def test_additive_bonus_counts_each_shared_tag(catalogue):
    model = SimilarityModel(catalogue, replace(PRODUCTION, additive_bonus=True))
    assert get_neighbour_lists(model.neighbours(2), "Desktop")[1] == [
        (2, -6.0),
        (3, -0.401434),
    ]


def test_no_bonus_is_applied_without_special_tags(catalogue):
    model = SimilarityModel(catalogue, replace(PRODUCTION, special_tags=()))
    assert get_neighbour_lists(model.neighbours(2), "Desktop")[1] == [
        (2, 0.0),
        (3, 2.598566),
    ]


def test_pseudo_documents_lower_idf_of_damped_terms_and_raise_others(spark, catalogue):
    damped_labels = [
        ("NyxCasino", "provider"),
        ("North", "provider"),
        ("Free spins", "tag"),
    ]
    damping = Damping(
        source(spark, "damped_labels", "label listname", damped_labels), 2, 3
    )
    desktop_stats = get_term_statistics(
        SimilarityModel(catalogue, damping=damping), "Desktop"
    )
    assert desktop_stats["north"] == desktop_stats["cascade"] == (4, 15, 1.163151)
    assert desktop_stats["spins"] == (5, 15, 0.980829)
    assert desktop_stats["slots"] == (7, 15, 0.693147)


def test_zero_pseudo_documents_leave_statistics_unchanged(spark, catalogue, model):
    labels = source(
        spark, "damped_labels", "label listname", [("North Pole", "provider")]
    )
    damped_model = SimilarityModel(catalogue, damping=Damping(labels, 0, 0))
    assert get_term_statistics(damped_model, "Desktop") == get_term_statistics(
        model, "Desktop"
    )


def test_strict_rules_drop_shared_channel_minigames_and_unlisted_games(catalogue):
    strict_model = SimilarityModel(catalogue, STRICT)
    desktop_candidates = strict_model.candidates.where(col("devicetype") == "Desktop")
    assert sorted(row.walletgameid for row in desktop_candidates.collect()) == [
        1,
        2,
        3,
        4,
    ]
    assert dict(collect_rows(strict_model.sizes)) == {"Desktop": 8, "Mobile": 3}


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    with settings_applied(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(build_game_labels(Catalogue.read(spark, awkward_dir)))
    assert (
        plan.count("Or(StringContains(channel,Desktop),StringContains(channel,Mobile))")
        == 2
    )
    assert not any(
        column in plan for column in ("description", "gametagid", "taggedat")
    )


def test_small_query_set_avoids_collect_list_on_skewed_sentinel_id(spark, catalogue):
    sentinel_tags = [(-1, f"junk{n}", "Slots", "Desktop") for n in range(500)]
    sentinel_tags = source(
        spark, "game_tags", "walletgameid tagname classification channel", sentinel_tags
    )
    model = SimilarityModel(
        Catalogue(catalogue.tags.union(sentinel_tags), catalogue.games), TRIAL
    )
    query_games = spark.createDataFrame([(3,)], "walletgameid bigint")
    plan = get_executed_plan(model.neighbours_of(query_games))
    assert "partial_sum" in plan and "collect_list" not in plan and "Arrow" not in plan
    assert_same_rows(
        model.neighbours_of(query_games), model.neighbours().where("game1 = 3")
    )


@pytest.mark.parametrize("channels", [(), ("",), ("Mobile", "Mobile")])
def test_rules_reject_invalid_channel_lists(channels):
    with pytest.raises(ValueError):
        Rules(channels=channels)
