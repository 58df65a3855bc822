"""Derive labels, candidates and other game attributes from raw tag and listing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from gamekin.functions.text import (
    contains_any,
    is_nonempty,
    replace_values,
    split_at_whitespace,
)
from gamekin.operators.tfidf import count_terms
from gamekin.settings import NOT_A_GAME_ID, PRODUCTION, UNMATCHED_ID, Rules
from gamekin.sources.catalogue import Catalogue

CHANNEL_KEY = ["devicetype"]
GAME_KEY = ["devicetype", "walletgameid"]
TERM_KEY = ["devicetype", "term"]

# Placeholder label for listings with a null provider.
UNKNOWN_PROVIDER = "null"


def explode_channels(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Explode each row into one per entry of `channels` found in `channel`, as `devicetype`."""
    return (
        df.where(contains_any("channel", channels))
        .withColumn("devicetype", explode(lit(list(channels))))
        .where(col("channel").contains(col("devicetype")))
    )


def is_valid_tag() -> Column:
    """True for tag rows with a non-null game id and a non-empty tag name and classification."""
    return (
        col("walletgameid").isNotNull()
        & is_nonempty("tagname")
        & is_nonempty("classification")
    )


def is_valid_game_id() -> Column:
    """True for ids other than null and the two sentinel values."""
    return ~col("walletgameid").isin(NOT_A_GAME_ID, UNMATCHED_ID)


def get_valid_listings(games: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Return classified game listings with the canonical provider name in `providernames`."""
    is_valid = (col("walletgameid") != NOT_A_GAME_ID) & is_nonempty("classification")
    provider = replace_values("providername", rules.provider_renames).alias(
        "providernames"
    )
    return games.where(is_valid).select(
        "walletgameid", provider, "classification", "channel"
    )


def build_tag_labels(tags: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Build one label per valid tag row and channel. Duplicate rows add to the label's weight."""
    return explode_channels(tags.where(is_valid_tag()), rules.channels).select(
        *GAME_KEY, lit("tag").alias("origin"), col("tagname").alias("label")
    )


def get_provider_classes(games: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Count valid listings per channel, game, provider and classification."""
    provider = coalesce("providernames", lit(UNKNOWN_PROVIDER)).alias("provider")
    return (
        explode_channels(get_valid_listings(games, rules), rules.channels)
        .groupBy(*GAME_KEY, provider, "classification")
        .agg(count("*").alias("n_listings"))
    )


def build_listing_labels(games: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Unpivot each distinct (provider, classification) pair of a game into two labels."""
    provider_classes = get_provider_classes(games, rules)
    return provider_classes.unpivot(
        GAME_KEY, ["classification", "provider"], "origin", "label"
    )


def build_game_labels(catalogue: Catalogue, rules: Rules = PRODUCTION) -> DataFrame:
    """Build each game's bag of labels per channel: one row per occurrence, with its `origin`."""
    tag_labels = build_tag_labels(catalogue.tags, rules)
    listing_labels = build_listing_labels(catalogue.games, rules)
    if rules.tagged_only:
        listing_labels = listing_labels.join(
            tag_labels.select(*GAME_KEY).distinct(), GAME_KEY
        )
    return tag_labels.unionByName(listing_labels)


def count_label_terms(labels: DataFrame) -> DataFrame:
    """Tokenize labels and compute term frequencies per channel and game."""
    return count_terms(labels, GAME_KEY, split_at_whitespace("label"))


def build_tag_markers(tags: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Aggregate special tags and exclusion flags per channel and game.

    `groups` holds the indices of the game's special tags in `rules.special_tags`. `flagged` is true
    if the game has the excluded tag, and `excluded` if that tag removes it from the neighbour lists.
    """
    is_eligible = (
        col("walletgameid").isNotNull()
        if rules.unclassified_markers
        else is_valid_tag()
    )
    is_excluded_tag = col("tagname").eqNullSafe(rules.excluded_tag)
    exclusion_applies = lit(rules.exclude_on_shared_channels) | (
        col("channel") == col("devicetype")
    )
    special_tag_indices = [
        F.max(when(col("tagname") == tag, index))
        for index, tag in enumerate(rules.special_tags)
    ]
    return (
        explode_channels(tags.where(is_eligible), rules.channels)
        .groupBy(*GAME_KEY)
        .agg(
            count_if(is_valid_tag()).alias("n_tag_rows"),
            array_compact(array(*special_tag_indices).cast("array<bigint>")).alias(
                "groups"
            ),
            bool_or(is_excluded_tag).alias("flagged"),
            bool_or(is_excluded_tag & exclusion_applies).alias("excluded"),
        )
    )


def build_all_game_markers(
    catalogue: Catalogue, rules: Rules = PRODUCTION
) -> DataFrame:
    """Extend `build_tag_markers` to every labelled game, including those with only listings."""
    markers = build_tag_markers(catalogue.tags, rules)
    if rules.tagged_only:
        return markers.where(col("n_tag_rows") > 0)
    listings = explode_channels(
        get_valid_listings(catalogue.games, rules), rules.channels
    )
    return (
        markers.join(listings.groupBy(*GAME_KEY).count(), GAME_KEY, "full")
        .where((col("n_tag_rows") > 0) | (col("count") > 0))
        .withColumn("groups", coalesce("groups", array()))
        .select(*markers.columns)
    )


def filter_candidates(markers: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Filter the output of `build_tag_markers` to games eligible for recommendation."""
    is_eligible_id = lit(rules.recommend_unmatched) | (
        col("walletgameid") != UNMATCHED_ID
    )
    return markers.where(is_eligible_id & (col("n_tag_rows") > 0) & ~col("excluded"))


def get_primary_providers(games: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Return one non-empty `provider` per game, taking the minimum if listings conflict."""
    return (
        games.where(is_nonempty("providername"))
        .groupBy("walletgameid")
        .agg(
            F.min(replace_values("providername", rules.provider_renames)).alias(
                "provider"
            )
        )
    )


def get_primary_classes(games: DataFrame) -> DataFrame:
    """Return one non-empty `classification` per game, taking the minimum if listings conflict."""
    return (
        games.where(is_nonempty("classification"))
        .groupBy("walletgameid")
        .agg(F.min("classification").alias("classification"))
    )


def get_distinct_tags(tags: DataFrame) -> DataFrame:
    """Return one row per game and tag, deduplicated across channels."""
    valid_tags = tags.where(is_valid_tag() & (col("walletgameid") != UNMATCHED_ID))
    return valid_tags.select("walletgameid", "tagname").distinct()


def get_games_on_list(listed_games: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct game ids on the given curated list."""
    return (
        listed_games.where(col("listname") == list_name)
        .select("walletgameid")
        .distinct()
    )
