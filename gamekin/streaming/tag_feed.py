"""Streaming jobs that read only the tag feed: ingestion and live aggregations of tag edits."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from gamekin.functions.text import is_nonempty
from gamekin.functions.times import micros, period_number, utc_day
from gamekin.plans.changes import CHANGE_ORDER, TAG_FEED, TAG_KEY
from gamekin.plans.labels import explode_channels
from gamekin.settings import PRODUCTION
from gamekin.streaming.job import AggregatingJob, StreamJob, replay

# A change is late if its arrival delay exceeds `LATENESS_THRESHOLD`.
# Inactivity longer than `SESSION_GAP` ends a session.
LATENESS_THRESHOLD = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)


class TagIngest(StreamJob):
    """Deduplicates changes, writes valid ones partitioned by UTC date and quarantines the rest."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        def build_writer(df: DataFrame, name: str) -> DataStreamWriter:
            deduped = df.dropDuplicates(["changeid"])
            return deduped.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )

        changes = self._judged()
        is_valid = col("verdict") == "ok"
        valid_changes = changes.where(is_valid).withColumn(
            "change_date", utc_day("changedat")
        )
        return {
            "landed": build_writer(valid_changes, "landed").partitionBy("change_date"),
            "quarantine": build_writer(changes.where(~is_valid), "quarantine"),
        }

    def result(self) -> DataFrame:
        schema = self._judged().schema
        valid_changes, quarantined = (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{name}")
            .select(*schema.names)
            for name in ("landed", "quarantine")
        )
        return valid_changes.unionByName(quarantined)

    def _judged(self) -> DataFrame:
        quality_cols = {"verdict": TAG_FEED.verdict(), "is_late": _is_late()}
        return self.stream(TAG_FEED.name).withColumns(quality_cols).drop("receivedat")


class TagState(AggregatingJob):
    """Tracks the latest change and the change count per game, tag and channel."""

    key = TAG_KEY

    def aggregate(self) -> DataFrame:
        latest = F.max(
            struct(*CHANGE_ORDER, _is_addition().alias("present"), "classification")
        )
        return (
            _read_deduplicated_changes(self)
            .groupBy(*self.key)
            .agg(latest.alias("latest"), count("*").alias("n_changes"))
            .select(*self.key, "latest.*", "n_changes")
            .select(
                *self.key,
                "present",
                "classification",
                "changeid",
                "changedat",
                "n_changes",
            )
        )


class TagActivity(AggregatingJob):
    """Counts additions, removals and late arrivals per UTC day, channel and tag."""

    key = ("change_date", "devicetype", "tagname")

    def aggregate(self) -> DataFrame:
        return (
            explode_channels(
                _read_deduplicated_changes(self).where(is_nonempty("tagname")),
                PRODUCTION.channels,
            )
            .withColumn("change_date", utc_day("changedat"))
            .groupBy(*self.key)
            .agg(
                count_if(_is_addition()).alias("n_adds"),
                count_if(~_is_addition()).alias("n_removes"),
                count_if(_is_late()).alias("n_late"),
            )
        )


class EditSessions(AggregatingJob):
    """Sessionizes each game's changes, splitting on gaps longer than `SESSION_GAP`.

    The stream aggregates by game and tumbling window of that length, so no window spans two
    sessions. Windows are merged into sessions on read, so a late change can bridge two sessions,
    and each game has at most 48 rows per day.
    """

    key = ("walletgameid", "slot")

    def aggregate(self) -> DataFrame:
        return (
            _read_deduplicated_changes(self)
            .withColumn("slot", period_number("changedat", SESSION_GAP))
            .groupBy(*self.key)
            .agg(
                F.min("changedat").alias("first_at"),
                F.max("changedat").alias("last_at"),
                count("*").alias("n_changes"),
                count_if(_is_addition()).alias("n_adds"),
            )
        )

    def result(self) -> DataFrame:
        game_window = Window.partitionBy("walletgameid").orderBy("slot")
        gap = unix_micros("first_at") - unix_micros(lag("last_at").over(game_window))
        return (
            super()
            .result()
            .withColumn("starts_anew", gap > micros(SESSION_GAP))
            .withColumn("session", count_if("starts_anew").over(game_window))
            .groupBy("walletgameid", "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_changes").alias("n_changes"),
                F.sum("n_adds").alias("n_adds"),
            )
            .drop("session")
        )


def stream_tag_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid and quarantined tag changes, deduplicated and with late arrivals flagged."""
    return replay(spark, data_dir, TagIngest)


def stream_tag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each edited tag is currently on its game, along with its latest change."""
    return replay(spark, data_dir, TagState)


def stream_tag_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily edits per tag and channel; a spike signals upcoming neighbour list changes."""
    return replay(spark, data_dir, TagActivity)


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's edit sessions; its neighbour list needs one refresh per session."""
    return replay(spark, data_dir, EditSessions)


def _read_deduplicated_changes(job: StreamJob) -> DataFrame:
    return TAG_FEED.valid(job.stream(TAG_FEED.name)).dropDuplicates(["changeid"])


def _is_addition() -> Column:
    return col("changetype") == TAG_FEED.writes


def _is_late() -> Column:
    return unix_micros("receivedat") - unix_micros("changedat") > micros(
        LATENESS_THRESHOLD
    )
