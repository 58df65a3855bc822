"""Tests for streaming jobs under restarts, replayed micro-batches and late-arriving data."""

from pathlib import Path

import pytest

from gamekin.plans.model import SimilarityModel
from gamekin.session import settings_applied
from gamekin.streaming.job import BATCH_BYTES_SETTING
from gamekin.streaming.live_model import LiveTermStatistics, NewGameNeighbours
from gamekin.streaming.tag_feed import EditSessions, TagIngest, TagState
from gamekin.streaming.tagging_delay import TaggingDelay
from tests.support import assert_same_rows, parse_utc_timestamp, collect_rows, source

TAG_CHANGE_COLUMNS = "changeid changetype walletgameid tagname classification channel changedat receivedat"


def at(day_time):
    return parse_utc_timestamp(f"2024-01-{day_time}")


def make_tag_change(
    change_id,
    event_time,
    change_type="add",
    game=500,
    tag="Cascade",
    received="31 00:00",
):
    return (
        change_id,
        change_type,
        game,
        tag,
        "Slots",
        "Desktop",
        at(event_time),
        at(received),
    )


class StreamingJobHarness:
    """Manage a job's input and working directories. Each run recreates the job to simulate a restart."""

    def __init__(self, spark, root_dir):
        self.spark = spark
        self.inbox = f"{root_dir}/inbox"
        self.folder = f"{root_dir}/job"

    def deliver(self, *rows, table="game_tag_changes", columns=TAG_CHANGE_COLUMNS):
        input_df = source(self.spark, table, columns, list(rows))
        input_df.write.parquet(f"{self.inbox}/{table}", mode="append")

    def run(self, job_class, **kwargs):
        job = job_class(self.spark, self.inbox, self.folder, **kwargs)
        job.catch_up()
        return job.result()

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing output and committing."""
        for commits_dir in Path(self.folder).glob("progress/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / filename).unlink(missing_ok=True)


@pytest.fixture
def site(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def test_ingest_deduplicates_changes_and_partitions_by_utc_date(site):
    on_time = make_tag_change(1, "01 23:59", received="02 23:59")
    invalid = make_tag_change(2, "02 00:00", None)
    site.deliver(on_time, invalid)
    site.run(TagIngest)
    site.lose_last_commit()
    site.deliver(on_time, invalid, make_tag_change(3, "02 00:00"))
    ingested_df = site.run(TagIngest).select("changeid", "verdict", "is_late")
    assert_same_rows(
        ingested_df, [(1, "ok", False), (2, "bad_type", True), (3, "ok", True)]
    )
    partitions = sorted(
        path.name for path in Path(site.folder).glob("landed/change_date=*")
    )
    assert partitions == ["change_date=2024-01-01", "change_date=2024-01-02"]


def test_late_change_is_counted_but_does_not_overwrite_newer_state(site):
    removal = make_tag_change(2, "05 10:00", "remove")
    site.deliver(removal)
    site.run(TagState)
    site.lose_last_commit()
    site.deliver(make_tag_change(1, "01 10:00"), removal)
    assert collect_rows(
        site.run(TagState).select("present", "changeid", "n_changes")
    ) == [(False, 2, 2)]


def test_late_change_merges_two_sessions(site):
    site.deliver(
        make_tag_change(1, "01 10:00"), make_tag_change(2, "01 11:00", "remove")
    )
    assert site.run(EditSessions).count() == 2
    site.deliver(make_tag_change(3, "01 10:30"))
    assert collect_rows(site.run(EditSessions)) == [
        (500, at("01 10:00"), at("01 11:00"), 3, 2)
    ]


def test_running_job_picks_up_new_files(spark, site):
    site.deliver(make_tag_change(1, "01 10:00"))
    job = TagState(spark, site.inbox, site.folder)
    (query,) = job.start(every="100 milliseconds")
    try:
        site.deliver(make_tag_change(2, "01 11:00", "remove"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result().select("present", "n_changes")) == [(False, 2)]


def test_term_statistics_count_each_game_once_across_batches(site, catalogue):
    source_options = {
        "table": "game_tags",
        "columns": "walletgameid tagname classification channel",
    }
    site.deliver((1, "Slots wild", "Slots", "Desktop"), **source_options)
    site.run(LiveTermStatistics, games=catalogue.games)
    site.lose_last_commit()
    site.deliver(
        (1, "Wild", "Slots", "Desktop"),
        (99, "wild", "Slots", "Desktop"),
        **source_options,
    )
    result_df = site.run(LiveTermStatistics, games=catalogue.games).where(
        "devicetype = 'Desktop'"
    )
    counts = {row.term: (row.occurrences, row.df, row.m) for row in result_df.collect()}
    assert (counts["wild"], counts["slots"]) == ((3, 2, 9), (8, 7, 9))


def test_backlog_is_processed_in_size_limited_batches(spark, site, catalogue):
    source_options = {
        "table": "game_tags",
        "columns": "walletgameid tagname classification channel",
    }
    for _ in range(2):
        site.deliver((99, "Wild", "Slots", "Desktop"), **source_options)
    with settings_applied(spark, {BATCH_BYTES_SETTING: "1"}):
        result_df = site.run(LiveTermStatistics, games=catalogue.games)
    assert collect_rows(
        result_df.where("term = 'wild'").select("occurrences", "df")
    ) == [(2, 1)]
    assert len(list(Path(site.folder).glob("progress/totals/commits/[0-9]*"))) == 2


def test_tagging_delay_is_recomputed_when_tags_arrive_late(site):
    columns = "changeid changetype gameid walletgameid changedat"
    site.deliver(
        (1, "upsert", 9, 500, at("02 12:00")), table="game_changes", columns=columns
    )
    site.deliver(make_tag_change(1, "02 11:59:59"), make_tag_change(2, "03 12:00:01"))
    assert collect_rows(site.run(TaggingDelay).select("n_adds", "first_add_at")) == [
        (0, None)
    ]
    for n_adds, event_time in enumerate(["03 12:00", "02 12:00"], start=1):
        site.deliver(*[make_tag_change(10 + n_adds, event_time)] * 2)
        site.lose_last_commit()
        result_df = site.run(TaggingDelay).select("n_adds", "first_add_at")
        assert collect_rows(result_df) == [(n_adds, at(event_time))]


def test_new_game_neighbours_track_tag_changes_and_clear_when_untagged(site, catalogue):
    model = SimilarityModel(catalogue)

    def get_neighbours_after(*changes):
        site.deliver(*changes)
        return collect_rows(
            site.run(NewGameNeighbours, model=model, k=1).select("game1", "game2")
        )

    assert get_neighbours_after(
        make_tag_change(1, "01 10:00"), make_tag_change(9, "01 10:00", game=4)
    ) == [(500, 3)]
    retag_changes = make_tag_change(2, "01 11:00", "remove"), make_tag_change(
        3, "01 11:00", tag="Free spins"
    )
    assert get_neighbours_after(*retag_changes) == [(500, 5)]
    assert (
        get_neighbours_after(make_tag_change(4, "01 12:00", "remove", tag="Free spins"))
        == []
    )
