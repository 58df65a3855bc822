"""Approximate neighbours and distance percentiles, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from gamekin.functions.distances import SearchConfig
from gamekin.operators.cells import find_approx_neighbours_in_cells
from gamekin.operators.champions import search_champion_lists
from gamekin.operators.lists import explode_to_pairs
from gamekin.operators.skew import add_running_total
from gamekin.operators.tiles import Grid, bulk
from gamekin.plans.content import CORPUS, as_neighbour_rows, embedding_vectors
from gamekin.plans.labels import CHANNEL_KEY
from gamekin.plans.model import LIST_COLUMNS, SimilarityModel, to_game_pairs
from gamekin.sources.catalogue import read_source
from gamekin.sources.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# With smaller cells, tile setup overhead would outweigh the distance computation.
_MIN_GAMES_PER_CELL = 32


def estimate_distance_percentiles(
    vectors: DataFrame, percentiles: Sequence[int], sampled_pairs: int = 400_000
) -> DataFrame:
    """Estimate percentiles of each channel's pre-bonus pairwise distances from a sample of pairs.

    All games are hashed into cells and compared within their own cell. Each pair is equally
    likely to be sampled, so the rank of an estimate has a standard error of at most
    `0.5 / sqrt(sampled_pairs)`. Results are exact for channels with fewer pairs than the sample.
    """
    n_games = count("*")
    n_pairs = call_function("div", n_games * (n_games - 1), lit(2))
    n_cells = floor(least(n_pairs / sampled_pairs, n_games / _MIN_GAMES_PER_CELL))
    channel_stats = vectors.groupBy(*CHANNEL_KEY).agg(
        n_pairs.alias("n_pairs"), greatest(n_cells, lit(1)).alias("n_cells")
    )
    cell = pmod(xxhash64("id", *CHANNEL_KEY), col("n_cells")).alias("cell")
    members = vectors.join(broadcast(channel_stats), CHANNEL_KEY).select(
        *vectors.columns, cell, bulk()
    )
    histogram = materialize(
        explode_to_pairs(Grid(members, members, CHANNEL_KEY).search(SearchConfig()))
        .where(col("id") < col("neighbour"))
        .groupBy(*CHANNEL_KEY, "distance")
        .count()
    )
    sample_sizes = histogram.groupBy(*CHANNEL_KEY).agg(F.sum("count").alias("measured"))
    scaled_rank = col("pct") * col("measured")
    scaled_cumulative = 100 * col("through")
    return (
        add_running_total(histogram, CHANNEL_KEY, ["distance"], col("count"), "through")
        .join(broadcast(sample_sizes.join(channel_stats, CHANNEL_KEY)), CHANNEL_KEY)
        .withColumn("pct", explode(lit(list(percentiles))))
        .where(
            (scaled_cumulative - 100 * col("count") < scaled_rank)
            & (scaled_rank <= scaled_cumulative)
        )
        .select(*CHANNEL_KEY, "pct", "distance", "n_pairs")
    )


def similar_games_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the production neighbour lists at 95% recall, using few comparisons."""
    model = SimilarityModel.read(spark, data_dir)
    neighbours = search_champion_lists(
        model.vectors, model.search(), CHANNEL_KEY, recall=0.95
    )
    return to_game_pairs(neighbours).select(*LIST_COLUMNS)


def embedding_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for each precomputed embedding, at 90% recall."""
    vectors = embedding_vectors(read_source(spark, data_dir, "embeddings")).drop(
        "groups", "label"
    )
    return as_neighbour_rows(
        find_approx_neighbours_in_cells(vectors, 20, CORPUS), "vec_id"
    )


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the distance between games, to help choose a bonus or a radius."""
    return estimate_distance_percentiles(
        SimilarityModel.read(spark, data_dir).vectors, PERCENTILES
    )
