"""Tests for the command-line interface."""

import pytest

from gamekin.cli import main
from gamekin.sources.workspace import create_scratch_database
from gamekin.streaming.live_model import LiveTermStatistics
from tests.support import source


@pytest.fixture
def warehouse(spark, catalogue):
    """Switch to a scratch database containing the source tables under their default names."""
    spark.catalog.setCurrentDatabase(create_scratch_database(spark))
    catalogue.tags.write.saveAsTable("game_tags")
    catalogue.games.write.saveAsTable("games")
    source(spark, "customer_groups", "brandid", [(1,)]).write.saveAsTable(
        "customer_groups"
    )
    listed_games = source(
        spark, "listed_games", "walletgameid listname", [(1, "top"), (3, "spot")]
    )
    listed_games.write.saveAsTable("listed_games")
    yield
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.usefixtures("warehouse")
def test_publish_add_groups_and_withdraw_update_table(spark):
    assert (
        main(["publish", "shown", "--channels", "Mobile", "--run-date", "2024-03-01"])
        == 0
    )
    assert spark.table("shown").where("rundate = '2024-03-01'").count() == 6
    source(spark, "customer_groups", "brandid", [(2,)]).write.insertInto(
        "customer_groups"
    )
    assert main(["add-groups", "shown"]) == 0
    assert spark.table("shown").count() == 12
    assert main(["withdraw", "shown"]) == 0
    assert spark.table("shown").isEmpty()


@pytest.mark.usefixtures("warehouse")
def test_trial_includes_listed_games(spark):
    assert main(["trial", "tried"]) == 0
    assert [row.game2 for row in spark.table("tried").orderBy("rn").collect()][:2] == [
        -1,
        3,
    ]


@pytest.mark.usefixtures("warehouse")
def test_missing_table_returns_nonzero_exit_code(spark):
    assert main(["publish", "shown", "--tags", "no_such_table"]) == 1
    assert not spark.catalog.tableExists("shown")


@pytest.mark.usefixtures("warehouse")
def test_validates_sources_and_backfills_past_date(spark):
    assert main(["validate", spark.catalog.currentDatabase()]) == 0
    assert spark.table("quarantined_game_tags").count() == 3
    assert main(["backfill", "past", "2023-01-01", "--tags", "usable_game_tags"]) == 0
    assert spark.table("past").count() == 36


@pytest.mark.usefixtures("warehouse")
def test_stream_processes_available_data_and_stops(spark, catalogue, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    job_dir = f"{tmp_path}/job"
    catalogue.tags.write.parquet(f"{input_dir}/game_tags")
    assert main(["stream", "term-statistics", input_dir, job_dir]) == 0
    statistics = LiveTermStatistics(spark, input_dir, job_dir, catalogue.games).result()
    assert dict(statistics.select("devicetype", "m").collect()) == {
        "Desktop": 10,
        "Mobile": 4,
    }
