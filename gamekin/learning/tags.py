"""Tag co-occurrence models: tag completion and tag embeddings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    log1p,
    sequence,
    sort_array,
    sqrt,
    struct,
)

from gamekin.learning.completion import BasketCompletionModel, compute_recall
from gamekin.operators.cells import find_approx_neighbours_in_cells
from gamekin.operators.projection import fit_projection, project
from gamekin.operators.skew import join_skewed, add_row_number
from gamekin.operators.tfidf import normalize_vectors
from gamekin.plans.content import CORPUS
from gamekin.plans.labels import get_distinct_tags
from gamekin.plans.tag_patterns import symmetrize_pairs, compute_tag_pair_stats
from gamekin.sources.catalogue import read_source
from gamekin.sources.workspace import materialize, create_scratch_database

log = logging.getLogger(__name__)

# PMI floor, for tag pairs that co-occur no more often than expected by chance.
_MIN_PMI = 0.01


def mark_held_out(tag_sets: DataFrame, min_tags: int = 5) -> DataFrame:
    """Flag one tag as `held_out`, chosen by game id, for each game with at least `min_tags`."""
    tag_counts = tag_sets.groupBy("walletgameid").count()
    numbered = add_row_number(tag_sets, ["walletgameid"], ["tagname"], "place")
    is_selected = col("place") - 1 == F.abs(col("walletgameid") % col("count"))
    return join_skewed(numbered, tag_counts, ["walletgameid"]).select(
        *tag_sets.columns, (is_selected & (col("count") >= min_tags)).alias("held_out")
    )


def embed_tags(tag_sets: DataFrame, dimensions: int, n_related: int) -> DataFrame:
    """Return each tag's unit-norm `embedding` and its nearest neighbours as `related`.

    A tag is represented by its positive pointwise mutual information with co-occurring tags, and
    these vectors are reduced to their principal components (Levy and Goldberg, NIPS 2014). Only a
    tag that never co-occurs with another gets a zero vector. The nearest neighbour search is
    approximate.
    """
    cooccurrences = symmetrize_pairs(compute_tag_pair_stats(tag_sets, least_games=1))
    weighted_pmi = greatest(F.log("lift"), lit(_MIN_PMI)) * log1p("n_both")
    cooccurrences = materialize(
        cooccurrences.select("tag1", "tag2", weighted_pmi).toDF("id", "term", "weight")
    )
    norms = cooccurrences.groupBy("id").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    normalized = join_skewed(cooccurrences, norms, ["id"])
    normalized = materialize(
        normalized.withColumn("weight", col("weight") / col("length"))
    )

    projected = project(
        normalized, materialize(fit_projection(normalized, dimensions)), dimensions
    ).select(
        lit(0).alias("corpus"),
        "id",
        sequence(lit(1), lit(dimensions)).cast("array<bigint>").alias("terms"),
        col("coordinates").alias("weights"),
    )
    vectors = materialize(normalize_vectors(projected))
    sorted_neighbours = sort_array(collect_list(struct("rn", "neighbour")))["neighbour"]
    neighbours = find_approx_neighbours_in_cells(vectors, n_related, CORPUS)
    related = neighbours.groupBy("id").agg(sorted_neighbours.alias("related"))
    return (
        tag_sets.groupBy(col("tagname").alias("id"))
        .agg(count("*").alias("n_games"))
        .join(vectors, "id", "left")
        .join(related, "id", "left")
        .select(
            col("id").alias("tagname"),
            "n_games",
            coalesce("weights", array_repeat(lit(0.0), dimensions)).alias("embedding"),
            coalesce("related", array()).alias("related"),
        )
    )


def tag_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ten missing tags per game, holding out one tag per game to log recall."""
    tag_sets = materialize(get_distinct_tags(read_source(spark, data_dir, "game_tags")))
    flagged = materialize(mark_held_out(tag_sets)).toDF("basket", "item", "held_out")
    train = flagged.where(~col("held_out")).drop("held_out")
    recommender = BasketCompletionModel(spark, create_scratch_database(spark))
    recommender.fit(train)
    recommendations = recommender.propose(train, 10, ties=asc("item"))
    recall = compute_recall(flagged.where("held_out").drop("held_out"), recommendations)
    log.info("Share of the held-out tags recovered: %s", recall)
    return recommendations.toDF("walletgameid", "rn", "tagname", "score")


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed tags in 32 dimensions, so that tags with similar co-occurrences are close."""
    tag_sets = materialize(get_distinct_tags(read_source(spark, data_dir, "game_tags")))
    return embed_tags(tag_sets, dimensions=32, n_related=5)
