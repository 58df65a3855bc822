"""Streaming jobs that incrementally update parts of the similarity model between full runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gamekin.functions.text import split_at_whitespace
from gamekin.operators import tfidf
from gamekin.operators.neighbours import find_nearest_for_batch
from gamekin.plans.changes import CHANGE_ORDER, TAG_FEED, TAG_KEY
from gamekin.plans.labels import (
    CHANNEL_KEY,
    GAME_KEY,
    TERM_KEY,
    count_label_terms,
    build_listing_labels,
    build_tag_labels,
    build_tag_markers,
)
from gamekin.plans.model import SimilarityModel, to_game_pairs, build_game_vectors
from gamekin.plans.upkeep import known_games
from gamekin.settings import PRODUCTION, DISPLAYED_NEIGHBOURS, Rules
from gamekin.sources.catalogue import declared_schema, read_source
from gamekin.sources.upserts import UpsertTable
from gamekin.sources.workspace import materialize, temporary_tables
from gamekin.streaming.job import StreamJob, replay, store_batch

# Sentinel term added to every label, so its document frequency `df` equals the channel's document
# count `m`. It cannot collide with real terms, which never contain a space.
_ANY_LABEL = " "
_GAME_TERM_KEY = [*GAME_KEY, "term"]


class LiveTermStatistics(StreamJob):
    """Incrementally updates term statistics as tag rows arrive; the listings are static.

    One table stores the totals per term. Another records the batch in which each (game, term) pair
    first appeared, so a game counts once towards document frequency even if a batch is retried.
    """

    tables = ("game_tags",)

    _TOTALS = (
        "devicetype string, term string, occurrences bigint, df bigint, batch bigint"
    )
    _HOLDERS = "devicetype string, walletgameid bigint, term string, batch bigint"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        games: DataFrame,
        rules: Rules = PRODUCTION,
    ):
        super().__init__(spark, inbox, folder)
        self._rules = rules
        listing_terms = _explode_terms(build_listing_labels(games, rules))
        self._listed = materialize(listing_terms.groupBy(*GAME_KEY, "term").count())
        totals_schema, pairs_schema = map(
            StructType.fromDDL, (self._TOTALS, self._HOLDERS)
        )
        self._totals = UpsertTable(
            spark, f"{folder}/totals", totals_schema, TERM_KEY, ["batch"], TERM_KEY
        )
        self._holders = UpsertTable(
            spark,
            f"{folder}/holders",
            pairs_schema,
            _GAME_TERM_KEY,
            ["batch"],
            _GAME_TERM_KEY,
        )

    def writers(self) -> Mapping[str, DataStreamWriter]:
        return {
            "totals": self.stream("game_tags").writeStream.foreachBatch(
                self.apply_batch
            )
        }

    @temporary_tables()
    def apply_batch(self, tags: DataFrame, batch_id: int) -> None:
        """Idempotently add a batch's term occurrences and new (game, term) pairs to the totals."""
        counts = materialize(
            _explode_terms(build_tag_labels(tags, self._rules))
            .groupBy(*_GAME_TERM_KEY)
            .count()
        )
        seen_pairs = self._holders.read(matching=counts.select(*_GAME_TERM_KEY)).where(
            col("batch") < batch_id
        )
        new_pairs = counts.join(self._listed, _GAME_TERM_KEY, "left_anti").join(
            seen_pairs, _GAME_TERM_KEY, "left_anti"
        )
        new_pairs = materialize(new_pairs.select(*_GAME_TERM_KEY, lit(1).alias("df")))
        totals = (
            self._totals.read(matching=counts.select(*TERM_KEY))
            .unionByName(
                counts.withColumnRenamed("count", "occurrences"),
                allowMissingColumns=True,
            )
            .unionByName(new_pairs, allowMissingColumns=True)
            .groupBy(*TERM_KEY)
            .agg(
                F.sum("occurrences").alias("occurrences"),
                zeroifnull(F.sum("df")).alias("df"),
                F.max("batch").alias("batch"),
            )
        )
        store_batch(
            self._totals, totals.where(~col("batch").eqNullSafe(batch_id)), batch_id
        )
        store_batch(self._holders, new_pairs, batch_id)

    def result(self) -> DataFrame:
        tag_stats = self._totals.read().drop("batch")
        listing_stats = self._listed.select(*TERM_KEY, "count", lit(1)).toDF(
            *tag_stats.columns
        )
        totals = materialize(
            tag_stats.unionByName(listing_stats)
            .groupBy(*TERM_KEY)
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("df").alias("df"))
        )
        is_sentinel = col("term") == _ANY_LABEL
        document_counts = totals.where(is_sentinel).select(
            *CHANNEL_KEY, col("df").alias("m")
        )
        terms = totals.where(~is_sentinel).join(broadcast(document_counts), CHANNEL_KEY)
        return terms.withColumn("idf", tfidf.idf(col("m"), col("df")))


class NewGameNeighbours(StreamJob):
    """Maintains neighbour lists for games that are not in `model`, based on their current tags.

    The model is static. A batch recomputes only the affected games. All of a game's lists are
    stored in one row, so an upsert leaves no stale neighbours.
    """

    _LISTS = """game1 bigint, batch bigint,
        entries array<struct<devicetype: string, game2: bigint, distance: double, rn: int>>"""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        model: SimilarityModel,
        k: int = DISPLAYED_NEIGHBOURS,
    ):
        super().__init__(spark, inbox, folder)
        self._model, self._search = model, model.search(k)
        # Build the model's tables up front: those materialized in a batch are deleted when it ends.
        self._candidates = model.vectors
        self._known = materialize(known_games(model.catalogue))
        changes_schema, lists_schema = map(
            StructType.fromDDL, (declared_schema(TAG_FEED.name), self._LISTS)
        )
        self._changes = UpsertTable(
            spark,
            f"{folder}/changes",
            changes_schema,
            TAG_KEY,
            CHANGE_ORDER,
            found_by=["walletgameid"],
        )
        self._lists = UpsertTable(
            spark, f"{folder}/lists", lists_schema, ["game1"], ["batch"]
        )

    def writers(self) -> Mapping[str, DataStreamWriter]:
        changes = TAG_FEED.valid(self.stream(TAG_FEED.name))
        return {"lists": changes.writeStream.foreachBatch(self.apply_batch)}

    @temporary_tables()
    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the changes to new games and recompute those games' neighbour lists."""
        new_game_changes = materialize(
            TAG_FEED.latest(changes).join(self._known, "walletgameid", "left_anti")
        )
        if new_game_changes.isEmpty():
            return
        store_batch(self._changes, new_game_changes, batch_id)
        affected_ids = new_game_changes.select("walletgameid").distinct()
        tags = materialize(TAG_FEED.written(self._changes.read(matching=affected_ids)))

        rules = self._model.rules
        weights = self._model.weigh_unseen(
            count_label_terms(build_tag_labels(tags, rules))
        )
        games = build_tag_markers(tags, rules).select(*GAME_KEY, "groups")
        queries = materialize(build_game_vectors(weights, games))
        neighbours = (
            to_game_pairs(
                find_nearest_for_batch(
                    queries, self._candidates, self._search, CHANNEL_KEY
                )
            )
            .groupBy("game1")
            .agg(
                collect_list(struct(*CHANNEL_KEY, "game2", "distance", "rn")).alias(
                    "entries"
                )
            )
        )
        store_batch(
            self._lists,
            affected_ids.toDF("game1").join(neighbours, "game1", "left"),
            batch_id,
        )

    def result(self) -> DataFrame:
        entries = self._lists.read().select("game1", inline("entries"))
        return entries.select(*CHANNEL_KEY, "game1", "game2", "distance", "rn")


def stream_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term statistics incrementally; the final result matches a full fit."""
    return replay(
        spark, data_dir, LiveTermStatistics, games=read_source(spark, data_dir, "games")
    )


def stream_new_game_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each new game without waiting for the next full run."""
    return replay(
        spark, data_dir, NewGameNeighbours, model=SimilarityModel.read(spark, data_dir)
    )


def _explode_terms(labels: DataFrame) -> DataFrame:
    terms = array_append(split_at_whitespace("label"), _ANY_LABEL)
    return labels.select(*GAME_KEY, explode(terms).alias("term"))
