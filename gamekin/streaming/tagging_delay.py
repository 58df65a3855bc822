"""A streaming join of the listing and tag feeds that measures how quickly listings are tagged."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gamekin.functions.text import is_nonempty
from gamekin.functions.times import micros, period_number
from gamekin.operators.intervals import count_points
from gamekin.plans.changes import LISTING_FEED, TAG_FEED
from gamekin.plans.labels import is_valid_game_id
from gamekin.sources.upserts import UpsertTable
from gamekin.sources.workspace import materialize, temporary_tables
from gamekin.streaming.job import StreamJob, replay, store_batch

TAGGING_WINDOW = timedelta(hours=24)


class TaggingDelay(StreamJob):
    """Counts the tags added to a game within `TAGGING_WINDOW` after each of its listing changes.

    Spark's stream-stream outer join requires a watermark, which would drop late rows and delay
    unmatched ones. Instead, both feeds are stored by game and period of length `TAGGING_WINDOW`,
    and each batch recomputes the affected periods.
    """

    tables = (LISTING_FEED.name, TAG_FEED.name)

    _LISTING = (
        "changeid bigint, gameid bigint, walletgameid bigint, changedat timestamp"
    )

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        events_schema = StructType.fromDDL(
            f"{self._LISTING}, is_tag boolean, period bigint"
        )
        delays_schema = StructType.fromDDL(
            f"{self._LISTING}, n_adds bigint, first_add_at timestamp, batch bigint"
        )
        event_key = ["walletgameid", "period", "is_tag", "changeid"]
        self._events = UpsertTable(
            spark,
            f"{folder}/events",
            events_schema,
            event_key,
            ["changedat"],
            found_by=["period"],
        )
        self._delays = UpsertTable(
            spark, f"{folder}/delays", delays_schema, ["changeid"], ["batch"]
        )

    def writers(self) -> Mapping[str, DataStreamWriter]:
        common_cols = ["changeid", "walletgameid", "changedat"]
        listings = LISTING_FEED.valid(self.stream(LISTING_FEED.name))
        listings = listings.where(col("changetype") == LISTING_FEED.writes)
        additions = self.stream(TAG_FEED.name).where(
            col("changetype") == TAG_FEED.writes
        )
        events = (
            additions.where(is_nonempty("tagname"))
            .select(*common_cols)
            .unionByName(
                listings.select(*common_cols, "gameid"), allowMissingColumns=True
            )
            .where(is_valid_game_id())
            .withColumn("is_tag", col("gameid").isNull())
            .withColumn("period", period_number("changedat", TAGGING_WINDOW))
        )
        return {"delays": events.writeStream.foreachBatch(self.apply_batch)}

    @temporary_tables()
    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Upsert the events and recompute tag counts for their periods and the preceding ones."""
        events = materialize(events)
        min_period, max_period = events.agg(F.min("period"), F.max("period")).first()
        if min_period is None:
            return
        store_batch(self._events, events, batch_id)

        def expand_periods(max_offset: int) -> DataFrame:
            periods = sequence(col("period") - 1, col("period") + max_offset)
            return events.select(
                "walletgameid", explode(periods).alias("period")
            ).distinct()

        candidates = self._events.read(matching=expand_periods(1))
        candidates = materialize(
            candidates.where(col("period").between(min_period - 1, max_period + 1))
        )
        listings = candidates.where(~col("is_tag")).join(
            expand_periods(0), ["walletgameid", "period"]
        )
        deadline = timestamp_micros(unix_micros("changedat") + micros(TAGGING_WINDOW))
        intervals = listings.withColumns(
            {"id": col("changeid"), "start": col("changedat"), "end": deadline}
        )
        additions = candidates.where("is_tag").withColumnRenamed("changedat", "at")
        counts = count_points(intervals, additions, "walletgameid")
        delays = listings.join(
            counts.toDF("changeid", "n_adds", "first_add_at"), "changeid"
        )
        store_batch(self._delays, delays, batch_id)

    def result(self) -> DataFrame:
        return self._delays.read().drop("batch")


def stream_tagging_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and earliest time of tag additions within a day of each listing upsert."""
    return replay(spark, data_dir, TaggingDelay)
