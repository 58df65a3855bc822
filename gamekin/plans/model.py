"""The similarity model: the pipeline from a catalogue to each game's nearest neighbours."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    signum,
    size,
    when,
)

from gamekin.functions.distances import SearchConfig
from gamekin.functions.numbers import round_fast
from gamekin.functions.text import split_at_whitespace
from gamekin.operators import tfidf
from gamekin.operators.neighbours import nearest, find_neighbour_lists
from gamekin.operators.skew import top_k_per_group, repartition_if_few_files
from gamekin.operators.term_join import compute_distances_by_term_join
from gamekin.plans.labels import (
    CHANNEL_KEY,
    GAME_KEY,
    TERM_KEY,
    build_game_labels,
    build_all_game_markers,
    count_label_terms,
    filter_candidates,
)
from gamekin.session import run_concurrently
from gamekin.settings import NOT_A_GAME_ID, PRODUCTION, Rules
from gamekin.sources.catalogue import Catalogue
from gamekin.sources.workspace import materialize, materialize_all

LIST_COLUMNS = [*CHANNEL_KEY, "game1", "game2", "distance", "rn"]


@dataclass(frozen=True)
class Damping:
    """Down-weights selected labels by inflating their document frequency.

    Attributes:
        labels: Rows of `label` and `listname`, which is 'provider' or 'tag'.
        provider_documents: Number of pseudo-documents containing every label on the provider list.
        tag_documents: Number of pseudo-documents containing every label on the tag list.
    """

    labels: DataFrame
    provider_documents: int = 200
    tag_documents: int = 300

    def apply(
        self, statistics: DataFrame, corpus_sizes: DataFrame, rules: Rules
    ) -> DataFrame:
        """Recompute IDF with the pseudo-documents, keeping the undamped value in `plain_idf`."""
        pseudo_doc_count = when(
            col("listname") == "provider", self.provider_documents
        ).when(col("listname") == "tag", self.tag_documents)
        pseudo_doc_freqs = (
            self.labels.where(pseudo_doc_count > 0)
            .select("listname", explode(split_at_whitespace("label")).alias("term"))
            .distinct()
            .groupBy("term")
            .agg(F.sum(pseudo_doc_count).alias("extra"))
            .withColumn("devicetype", explode(lit(list(rules.channels))))
        )
        doc_freq = coalesce("df", lit(0)) + coalesce("extra", lit(0))
        corpus_size = col("m") + self.provider_documents + self.tag_documents
        return (
            statistics.drop("m")
            .join(pseudo_doc_freqs, TERM_KEY, "full")
            .join(corpus_sizes, CHANNEL_KEY)
            .select(
                *TERM_KEY,
                doc_freq.alias("df"),
                corpus_size.alias("m"),
                tfidf.idf(corpus_size, doc_freq).alias("idf"),
                col("idf").alias("plain_idf"),
            )
        )


class SimilarityModel:
    """Builds neighbour lists and their intermediate tables from a catalogue.

    All channels are processed in one plan, keyed by the `devicetype` column. Each table is built
    lazily, and materialized if it has multiple consumers.
    """

    def __init__(
        self,
        catalogue: Catalogue,
        rules: Rules = PRODUCTION,
        damping: Damping | None = None,
    ):
        self.catalogue = catalogue
        self.rules = rules
        self.damping = damping
        self.spark = catalogue.tags.sparkSession

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SimilarityModel":
        return cls(Catalogue.read(spark, data_dir))

    @cached_property
    def _counted(self) -> list[DataFrame]:
        tags = repartition_if_few_files(self.catalogue.tags, "walletgameid", "tagname")
        labels = build_game_labels(Catalogue(tags, self.catalogue.games), self.rules)
        return materialize_all(
            count_label_terms(labels),
            build_all_game_markers(self.catalogue, self.rules),
        )

    @property
    def term_counts(self) -> DataFrame:
        """Term frequency `tf` per channel, game and term."""
        return self._counted[0]

    @property
    def roster(self) -> DataFrame:
        """Tag markers, one row per channel and labelled game."""
        return self._counted[1]

    @cached_property
    def sizes(self) -> DataFrame:
        """Corpus size `m` (the number of labelled games), one row per channel, broadcast."""
        return broadcast(self.roster.groupBy(*CHANNEL_KEY).agg(count("*").alias("m")))

    @cached_property
    def statistics(self) -> DataFrame:
        """`df`, `m` and `idf` per channel and term. The corpus includes non-candidate games."""
        term_statistics = tfidf.fit_idf(self.term_counts, self.sizes, CHANNEL_KEY)
        if self.damping:
            term_statistics = self.damping.apply(
                term_statistics, self.sizes, self.rules
            )
        return materialize(term_statistics)

    @cached_property
    def weights(self) -> DataFrame:
        """`tf`, `df` and the TF-IDF `weight` per channel, game and term."""
        return tfidf.apply_idf(self.term_counts, self.statistics, CHANNEL_KEY)

    @cached_property
    def candidates(self) -> DataFrame:
        """The rows of `roster` for games eligible for recommendation."""
        candidates = filter_candidates(self.roster, self.rules)
        if not self.rules.listed_only:
            return candidates
        listings = self.catalogue.games.where(col("walletgameid") != NOT_A_GAME_ID)
        return candidates.join(
            listings.select("walletgameid").distinct(), "walletgameid"
        )

    @cached_property
    def candidate_ids(self) -> DataFrame:
        """Channel and id of each candidate."""
        return self.candidates.select(*GAME_KEY)

    @cached_property
    def vectors(self) -> DataFrame:
        """The candidates as a vector frame."""
        return self.vectors_of(self.candidates.select(*GAME_KEY, "groups"))

    def vectors_of(self, games: DataFrame) -> DataFrame:
        """Materialize vectors for `games` (keyed by channel and game), preserving its columns."""
        return materialize(build_game_vectors(self.weights, games))

    def damped(self, damping: Damping) -> "SimilarityModel":
        """Return a copy of the model with the given damping, reusing the term counts."""
        model = SimilarityModel(self.catalogue, self.rules, damping)
        model._counted = self._counted
        return model

    def distances_from(self, query_ids: DataFrame) -> DataFrame:
        """Compute distances from a small set of `walletgameid`s to every candidate.

        The query games need not be candidates. `plain` is the distance before bonus and rounding,
        and `shared` is the number of special tags in common.
        """
        queries = self.roster.join(query_ids, "walletgameid", "left_semi")
        join_sides = (
            games.select(*GAME_KEY, "groups") for games in (queries, self.candidates)
        )
        join_inputs = (
            df.withColumnRenamed("walletgameid", "id")
            for df in (self.weights, *join_sides)
        )
        return compute_distances_by_term_join(*join_inputs, CHANNEL_KEY).select(
            *CHANNEL_KEY,
            col("query.id").alias("game1"),
            col("candidate.id").alias("game2"),
            col("distance").alias("plain"),
            size(array_intersect("query.groups", "candidate.groups")).alias("shared"),
        )

    def weigh_unseen(self, term_counts: DataFrame) -> DataFrame:
        """Compute TF-IDF weights for games outside the catalogue without refitting."""
        corpus_sizes = broadcast(self.statistics.select(*CHANNEL_KEY, "m").distinct())
        return tfidf.weigh_unseen(
            term_counts, self.statistics, corpus_sizes, CHANNEL_KEY
        )

    def search(self, k: int | None = None) -> SearchConfig:
        """Return the search config from the rules, optionally overriding `k`."""
        return self.rules.search if k is None else replace(self.rules.search, k=k)

    def lists(self, k: int | None = None) -> DataFrame:
        """Every candidate's exact list as one row (see `gamekin.operators.lists`)."""
        return find_neighbour_lists(
            self.vectors, self.vectors, self.search(k), CHANNEL_KEY
        )

    def neighbours(
        self, k: int | None = None, queries: DataFrame | None = None
    ) -> DataFrame:
        """Find the exact `k` nearest candidates for each query vector (default: all candidates)."""
        queries = self.vectors if queries is None else queries
        return _select_list_columns(
            nearest(queries, self.vectors, self.search(k), CHANNEL_KEY)
        )

    def neighbours_of(self, query_ids: DataFrame, k: int | None = None) -> DataFrame:
        """Find the exact `k` nearest candidates for a small set of `walletgameid`s.

        Each game is searched on every channel where it has labels.
        """
        config = self.search(k)
        shared_tag_count = col("shared")
        bonus = config.bonus * (
            shared_tag_count if config.additive else signum(shared_tag_count)
        )
        pairs = self.distances_from(query_ids).withColumn(
            "distance", round_fast(col("plain") - bonus)
        )
        order_by = ["distance", desc("game2")]
        return top_k_per_group(
            pairs, [*CHANNEL_KEY, "game1"], order_by, config.k
        ).select(*LIST_COLUMNS)


def build_game_vectors(weights: DataFrame, games: DataFrame) -> DataFrame:
    """Build a vector frame for `games` (keyed by channel and game), dropping any without weights."""
    vectors = tfidf.to_vectors(weights, CHANNEL_KEY, "walletgameid")
    return vectors.join(
        games.withColumnRenamed("walletgameid", "id"), ["id", *CHANNEL_KEY]
    )


def filter_channel(df: DataFrame, channel: str) -> DataFrame:
    """Filter to one channel and drop the channel column."""
    return df.where(col("devicetype") == channel).drop(*CHANNEL_KEY)


def for_each_channel(
    model: SimilarityModel, build: Callable[[str], DataFrame]
) -> DataFrame:
    """Run `build` concurrently per channel and union the results with a leading channel column."""

    def build_with_channel(channel: str) -> DataFrame:
        return build(channel).select(lit(channel).alias("devicetype"), "*")

    tasks = (partial(build_with_channel, channel) for channel in model.rules.channels)
    return reduce(DataFrame.unionByName, run_concurrently(model.spark, *tasks))


def to_game_pairs(pairs: DataFrame) -> DataFrame:
    """Rename a search result's `id` and `neighbour` columns to `game1` and `game2`."""
    return pairs.withColumnsRenamed({"id": "game1", "neighbour": "game2"})


def _select_list_columns(pairs: DataFrame) -> DataFrame:
    return to_game_pairs(pairs).select(*LIST_COLUMNS)
