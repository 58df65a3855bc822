"""Tests for play and impression jobs, using hand-computed cases and held-out data."""

import numpy as np

from gamekin.learning.players import click_model, player_taste_model
from gamekin.plans.plays_sql import TEST_PERIOD_START, WITH_PLAYS
from tests.support import assert_same_rows, parse_utc_timestamp, run_sql, write_tables

PLAYER_KEYS = ["devicetype", "playerid"]


def test_click_model_outperforms_ctr_by_rank_baseline(spark, sample_dir):
    query = f"""
        SELECT DISTINCT impressionid, rn, shownat < {TEST_PERIOD_START} AS trains,
               EXISTS (FROM game_plays p WHERE p.impressionid = i.impressionid) AS followed
        FROM list_impressions i"""
    impressions_pdf = run_sql(sample_dir, query).to_pandas().fillna({"rn": -1})
    ctr_by_rank = (
        impressions_pdf[impressions_pdf.trains]
        .groupby("rn")
        .followed.agg(lambda c: (c.sum() + 1) / (len(c) + 2))
    )
    test_pdf = impressions_pdf[~impressions_pdf.trains].merge(
        click_model(spark, sample_dir).toPandas(), "outer"
    )
    assert (
        test_pdf.clicked == test_pdf.followed
    ).all() and test_pdf.impressionid.is_unique

    def log_loss(probability):
        return -np.log(np.where(test_pdf.clicked, probability, 1 - probability)).mean()

    assert log_loss(test_pdf.probability) <= 0.99 * log_loss(
        test_pdf.rn.map(ctr_by_rank)
    )


def test_click_probability_defaults_to_half_without_training_data(spark, tmp_path):
    tables = {
        "list_impressions": [
            {"impressionid": 1, "shownat": parse_utc_timestamp("2024-01-30")}
        ]
    }
    assert_same_rows(
        click_model(spark, write_tables(tmp_path, tables)), [(1, False, 0.5)]
    )


def test_taste_model_outperforms_popularity_baseline(spark, larger_dir):
    # Use the larger sample: with 200 players per channel, the lift is only about one sixth.
    columns = (
        f"devicetype, playerid, walletgameid, playedat < {TEST_PERIOD_START} AS trains"
    )
    plays_pdf = run_sql(
        larger_dir, f"{WITH_PLAYS} SELECT DISTINCT {columns} FROM plays"
    ).to_pandas()
    train_pdf = plays_pdf[plays_pdf.trains]
    recommendations_pdf = player_taste_model(spark, larger_dir).toPandas()
    train_games, played_games, recommended_games = (
        pdf.groupby(PLAYER_KEYS).walletgameid.agg(set)
        for pdf in (train_pdf, plays_pdf, recommendations_pdf)
    )
    assert list(recommended_games.index) == list(train_games.index)
    player_counts = train_pdf.groupby("devicetype").walletgameid.value_counts()
    model_hits = baseline_hits = 0
    for player, games in train_games.items():
        popular_unplayed = [
            game for game in player_counts[player[0]].index if game not in games
        ]
        assert len(recommended_games[player] & set(popular_unplayed)) == 10
        model_hits += len(played_games[player] & recommended_games[player])
        baseline_hits += len(played_games[player] & set(popular_unplayed[:10]))
    assert model_hits >= 1.5 * baseline_hits
