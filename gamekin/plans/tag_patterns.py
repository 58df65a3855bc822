"""Tag usage patterns across all channels."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    xxhash64,
)

from gamekin.functions.times import utc_day
from gamekin.operators.itemsets import frequent_itemsets
from gamekin.operators.minhash import find_similar_set_pairs
from gamekin.plans.labels import get_distinct_tags, is_valid_tag
from gamekin.session import run_concurrently
from gamekin.settings import UNMATCHED_ID
from gamekin.sources.catalogue import read_source
from gamekin.sources.workspace import materialize

# 2^14 registers per HyperLogLog sketch, for a standard error below 1%.
_SKETCH_BITS = 14


def compute_tag_pair_stats(tag_sets: DataFrame, least_games: int) -> DataFrame:
    """Compute counts, Jaccard similarity and lift for tag pairs in at least `least_games` games.

    `tag_sets` must be materialized, with one row per distinct (game, tag) pair.
    """
    n_games, (tag_counts, pair_counts) = run_concurrently(
        tag_sets.sparkSession,
        partial(_count_games, tag_sets),
        partial(frequent_itemsets, _to_baskets(tag_sets), least_games, most_items=2),
    )
    n_both = col("n_both")
    n1 = col("n1")
    n2 = col("n2")
    return (
        pair_counts.toDF("tag1", "tag2", "n_both")
        .join(tag_counts.toDF("tag1", "n1"), "tag1", "left")
        .join(tag_counts.toDF("tag2", "n2"), "tag2", "left")
        .select(
            "tag1",
            "tag2",
            n_both,
            n1,
            n2,
            (n_both / (n1 + n2 - n_both)).alias("jaccard"),
            (n_both * float(n_games) / (n1.cast("double") * n2)).alias("lift"),
        )
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair from `compute_tag_pair_stats` in both directions."""
    directed_pairs = array(
        struct("tag1", "tag2", "n1", "n2"),
        expr("named_struct('tag1', tag2, 'tag2', tag1, 'n1', n2, 'n2', n1)"),
    )
    return pairs.select(inline(directed_pairs), "n_both", "jaccard", "lift")


def find_frequent_tag_sets(
    tag_sets: DataFrame, least_games: int, least_percent: int, most_tags: int
) -> DataFrame:
    """Find tag itemsets that meet both a minimum count and a minimum percentage of tagged games."""
    n_games = _count_games(tag_sets)
    min_count = max(least_games, -(-n_games * least_percent // 100))
    itemset_dfs = (
        df.select(
            array(*df.columns[:size]).alias("tags"),
            lit(size).alias("n_tags"),
            col("n_baskets").alias("n_games"),
            try_divide("n_baskets", lit(n_games)).alias("support"),
        )
        for size, df in enumerate(
            frequent_itemsets(_to_baskets(tag_sets), min_count, most_tags), 1
        )
    )
    return reduce(DataFrame.unionByName, itemset_dfs)


def estimate_monthly_reach(tags: DataFrame) -> DataFrame:
    """Return the row count and approximate cumulative distinct game count per tag and month.

    Only one mergeable sketch per tag and month is shuffled, regardless of the number of games.
    """
    is_valid = is_valid_tag() & (col("walletgameid") != UNMATCHED_ID)
    monthly_stats = (
        tags.where(is_valid & col("taggedat").isNotNull())
        .groupBy("tagname", trunc(utc_day("taggedat"), "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("walletgameid", _SKETCH_BITS).alias("games"),
        )
    )
    running_sketch = hll_union_agg("games").over(
        Window.partitionBy("tagname").orderBy("month_start")
    )
    return monthly_stats.withColumn(
        "games_so_far", hll_sketch_estimate(running_sketch)
    ).drop("games")


def find_reskins(tag_sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Find game pairs whose tag sets have a Jaccard similarity of at least `min_jaccard`.

    The MinHash search is approximate and may occasionally miss a pair.
    """
    hashed_tag_sets = tag_sets.groupBy(col("walletgameid").alias("id")).agg(
        collect_list(xxhash64("tagname")).alias("items")
    )
    return find_similar_set_pairs(hashed_tag_sets, min_jaccard).toDF(
        "game1", "game2", "n_shared", "jaccard"
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure tag co-occurrence. Highly correlated tags are double-counted in distances."""
    tag_sets = materialize(get_distinct_tags(read_source(spark, data_dir, "game_tags")))
    return compute_tag_pair_stats(tag_sets, least_games=5)


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to three tags as candidates for special tag groups."""
    tag_sets = materialize(get_distinct_tags(read_source(spark, data_dir, "game_tags")))
    return find_frequent_tag_sets(
        tag_sets, least_games=10, least_percent=1, most_tags=3
    )


def tag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's cumulative game count by month. Its IDF weight falls as this grows."""
    return estimate_monthly_reach(read_source(spark, data_dir, "game_tags"))


def reskin_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely reskins: game pairs whose tag sets have a Jaccard similarity of at least 0.8."""
    return find_reskins(
        get_distinct_tags(read_source(spark, data_dir, "game_tags")), 0.8
    )


def _to_baskets(tag_sets: DataFrame) -> DataFrame:
    return tag_sets.select(
        col("walletgameid").alias("basket"), col("tagname").alias("item")
    )


def _count_games(tag_sets: DataFrame) -> int:
    return tag_sets.select("walletgameid").distinct().count()
