"""Click-through rates of recommendations, joined with the similarity metrics of their games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_if,
    floor,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    try_divide,
    zeroifnull,
)

from gamekin.functions.numbers import round_fast, l2_norm
from gamekin.plans.labels import CHANNEL_KEY
from gamekin.plans.model import Damping, SimilarityModel
from gamekin.plans.plays import PAIR, listing_games
from gamekin.sources.catalogue import read_source
from gamekin.sources.workspace import materialize

BAND_WIDTH = 3


def label_impressions(
    impressions: DataFrame, plays: DataFrame, games: DataFrame
) -> DataFrame:
    """Deduplicate impressions, add a `clicked` flag and resolve both listings to their games."""
    clicks = (
        plays.select("impressionid", lit(True).alias("clicked")).dropna().distinct()
    )
    listing_lookup = listing_games(games)
    return (
        impressions.select("impressionid", *CHANNEL_KEY, "g1", "g2", "rn", "shownat")
        .distinct()
        .join(clicks, "impressionid", "left")
        .fillna(False, "clicked")
        .join(listing_lookup.toDF("g1", "game1"), "g1", "left")
        .join(listing_lookup.toDF("g2", "game2"), "g2", "left")
    )


def compute_pair_metrics(pairs: DataFrame, model: SimilarityModel) -> DataFrame:
    """Materialize metrics for the distinct `pairs` of two different candidates in a channel.

    Adds the pre-bonus `distance`, the `cosine` similarity, and whether they share a `special` tag.
    """
    pairs = pairs.select(*PAIR).where(col("game1") != col("game2")).distinct()
    for side in "12":
        vectors = model.vectors.select(
            *CHANNEL_KEY, "id", "groups", map_from_arrays("terms", "weights"), l2_norm()
        )
        names = (name + side for name in ("game", "groups", "terms", "length"))
        pairs = pairs.join(
            vectors.toDF(*CHANNEL_KEY, *names), [f"game{side}", *CHANNEL_KEY]
        )
    weight_diffs = map_zip_with(
        "terms1", "terms2", lambda _, a, b: zeroifnull(a) - zeroifnull(b)
    )
    norm1 = col("length1")
    norm2 = col("length2")
    distance = col("apart")
    return materialize(
        pairs.withColumn("apart", l2_norm(map_values(weight_diffs))).select(
            *PAIR,
            round_fast(distance).alias("distance"),
            round_fast(
                try_divide(
                    norm1 * norm1 + norm2 * norm2 - distance * distance,
                    2 * norm1 * norm2,
                )
            ).alias("cosine"),
            arrays_overlap("groups1", "groups2").alias("special"),
        )
    )


def compute_click_rates(counts: DataFrame, model: SimilarityModel) -> DataFrame:
    """Aggregate pair counts into click rates by channel, rank, distance band and special tag."""
    band = (floor(col("distance") / BAND_WIDTH) * BAND_WIDTH).cast("int").alias("band")
    return (
        counts.join(compute_pair_metrics(counts, model), PAIR, "left")
        .groupBy(*CHANNEL_KEY, "rn", band, "special")
        .agg(F.sum("n_shown").alias("n_shown"), F.sum("n_clicked").alias("n_clicked"))
        .withColumn("click_rate", col("n_clicked") / col("n_shown"))
    )


def load_impressions_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SimilarityModel]:
    """Load the labelled impressions (see `label_impressions`) and the model from `data_dir`."""
    model = SimilarityModel.read(spark, data_dir)
    logs = (
        read_source(spark, data_dir, table)
        for table in ("list_impressions", "game_plays")
    )
    return label_impressions(*logs, model.catalogue.games), model


def list_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click-through rates by rank and distance, for both plain and damped weighting."""
    impressions, model = load_impressions_and_model(spark, data_dir)
    count_aggs = count("*").alias("n_shown"), count_if("clicked").alias("n_clicked")
    counts = materialize(impressions.groupBy(*PAIR, "rn").agg(*count_aggs))
    damping = Damping(read_source(spark, data_dir, "damped_labels"))
    plain, damped = (
        compute_click_rates(counts, variant).select(lit(name).alias("weighting"), "*")
        for name, variant in (("plain", model), ("damped", model.damped(damping)))
    )
    return plain.union(damped)
