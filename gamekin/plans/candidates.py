"""Games eligible for recommendation, and the coverage of the special-tag bonus among them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    broadcast,
    col,
    concat,
    explode,
    transform,
    when,
)

from gamekin.plans.labels import (
    CHANNEL_KEY,
    GAME_KEY,
    filter_candidates,
    build_tag_markers,
)
from gamekin.settings import PRODUCTION, Rules
from gamekin.sources.catalogue import read_source
from gamekin.sources.workspace import materialize


def candidate_flags(tags: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """Return the candidates with a 0/1 column for each special tag and for the excluded tag."""
    has_tag = {
        tag: array_contains("groups", position)
        for position, tag in enumerate(rules.special_tags)
    }
    has_tag[rules.excluded_tag] = col("flagged")
    flags = [
        has_tag[tag].cast("int").alias("has_" + tag.lower().replace(" ", "_"))
        for tag in has_tag
    ]
    return filter_candidates(build_tag_markers(tags, rules), rules).select(
        *GAME_KEY, "n_tag_rows", *flags
    )


def count_special_tag_matches(tags: DataFrame, rules: Rules = PRODUCTION) -> DataFrame:
    """For each candidate, count the others that share its special tags, without a pairwise join.

    Games are counted once per subset of their special tags. Inclusion-exclusion over a game's own
    subsets then gives `partners` (sharing one tag or more), `multi_partners` (two or more) and
    `shared_tags` (summed over all partners).
    """
    candidates = materialize(
        filter_candidates(build_tag_markers(tags, rules), rules).select(
            *GAME_KEY, "groups"
        )
    )
    power_set = aggregate(
        "groups",
        array(array()).cast("array<array<bigint>>"),
        lambda acc, tag: concat(acc, transform(acc, lambda s: array_append(s, tag))),
    )
    subsets = candidates.groupBy(*CHANNEL_KEY, "groups").count()
    subsets = subsets.withColumn("subset", explode(power_set))
    match_counts = subsets.groupBy(*CHANNEL_KEY, "subset").agg(
        (F.sum("count") - 1).alias("others")
    )

    size = F.size("subset")
    signed_count = (
        when(size == 0, 0).when(size % 2 == 1, col("others")).otherwise(-col("others"))
    )
    per_combination = (
        subsets.join(match_counts, [*CHANNEL_KEY, "subset"])
        .groupBy(*CHANNEL_KEY, "groups")
        .agg(
            F.sum(signed_count).alias("partners"),
            F.sum((1 - size) * signed_count).alias("multi_partners"),
            F.sum(when(size == 1, signed_count).otherwise(0)).alias("shared_tags"),
        )
    )
    # Small enough to broadcast: at most one row per channel and combination of special tags.
    return candidates.join(broadcast(per_combination), [*CHANNEL_KEY, "groups"]).drop(
        "groups"
    )


def candidate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games eligible for each channel's lists, with their special-tag flags."""
    return candidate_flags(read_source(spark, data_dir, "game_tags"))


def special_bonus_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's special-tag match counts and once-only and additive bonus totals."""
    return count_special_tag_matches(read_source(spark, data_dir, "game_tags")).select(
        *GAME_KEY,
        "partners",
        "multi_partners",
        (-PRODUCTION.bonus * col("partners")).cast("bigint").alias("once_total"),
        (-PRODUCTION.bonus * col("shared_tags")).cast("bigint").alias("additive_total"),
    )
