"""Feature tables: labels, term statistics and TF-IDF weights."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gamekin.functions.numbers import l2_norm
from gamekin.functions.text import split_at_whitespace
from gamekin.operators import tfidf
from gamekin.operators.skew import add_row_number
from gamekin.plans.labels import (
    CHANNEL_KEY,
    GAME_KEY,
    build_game_labels,
    get_games_on_list,
    get_provider_classes,
)
from gamekin.plans.model import Damping, SimilarityModel
from gamekin.sources.catalogue import Catalogue, read_source
from gamekin.sources.tables import OrcTable
from gamekin.sources.workspace import materialize, new_scratch_table_name

# Default bucket count for feature hashing, and the bucket counts compared in the collision report.
HASH_WIDTH = 262_144
REPORTED_WIDTHS = {"small": 1024, "medium": 16_384, "default": HASH_WIDTH}


class TermStatisticsStore:
    """Persists fitted term statistics so that games can be weighted later without refitting."""

    def __init__(self, spark: SparkSession, table: str):
        self._table = OrcTable(spark, table)

    def save(self, statistics: DataFrame) -> None:
        """Overwrite the stored statistics."""
        self._table.overwrite(statistics.select(*CHANNEL_KEY, "term", "df", "m", "idf"))

    def read(self) -> DataFrame:
        return self._table.read()

    def sizes(self) -> DataFrame:
        """Return the corpus size `m`, one row per channel."""
        return self.read().select(*CHANNEL_KEY, "m").distinct()

    def weigh(self, term_counts: DataFrame) -> DataFrame:
        """Add `known` and `weight` columns to term counts using the stored statistics."""
        return tfidf.weigh_unseen(
            term_counts, self.read(), broadcast(self.sizes()), CHANNEL_KEY
        )


def term_bucket(width: int | Column) -> Column:
    """Hash the `term` column to a bucket index in [0, `width`)."""
    return pmod(xxhash64("term"), lit(width))


def build_label_texts(labels: DataFrame, labels_per_part: int = 10_000) -> DataFrame:
    """Concatenate each game's labels, in code point order, into a space-separated `text`.

    Labels are split into chunks numbered from 1 in `part`. Only a catch-all id has enough labels
    to need more than one chunk.
    """
    numbered_labels = add_row_number(
        labels.select(*GAME_KEY, "label"), GAME_KEY, ["label"], "place"
    )
    part = ceil(col("place") / labels_per_part).alias("part")
    text = array_join(sort_array(collect_list("label")), " ").alias("text")
    return (
        numbered_labels.groupBy("walletgameid", *CHANNEL_KEY, part)
        .agg(text)
        .select(*GAME_KEY, "part", "text")
    )


def compute_hashed_weights(
    model: SimilarityModel, width: int = HASH_WIDTH
) -> DataFrame:
    """Return each game's terms with their hash `bucket` and its `bucket_tf` and `weight`."""
    bucket_window = Window.partitionBy("walletgameid", "bucket", *CHANNEL_KEY)
    hashed_counts = materialize(
        model.term_counts.withColumn(
            "bucket", term_bucket(width).cast("int")
        ).withColumns(
            {
                "bucket_tf": F.sum("tf").over(bucket_window),
                "is_first": col("term") == F.min("term").over(bucket_window),
            }
        )
    )
    doc_freqs = hashed_counts.groupBy(*CHANNEL_KEY, "bucket").agg(
        count_if("is_first").alias("df")
    )
    statistics = materialize(doc_freqs.join(model.sizes, CHANNEL_KEY))
    weight = col("bucket_tf") * tfidf.idf(col("m"), col("df"))
    return hashed_counts.join(statistics, ["bucket", *CHANNEL_KEY], "left").select(
        *GAME_KEY, "term", "tf", "bucket", "bucket_tf", weight.alias("weight")
    )


def game_label_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's distinct labels and their counts per channel."""
    label_counts = (
        build_game_labels(Catalogue.read(spark, data_dir))
        .groupBy(*GAME_KEY, "label")
        .agg(count("*").alias("uses"), count_if(col("origin") == "tag").alias("as_tag"))
    )
    bags = label_counts.groupBy(*GAME_KEY).agg(
        sort_array(collect_list(struct("label", "uses"))).alias("bag"),
        F.sum("uses").alias("n_labels"),
        F.sum("as_tag").alias("n_tags"),
    )
    return bags.select(
        *GAME_KEY,
        col("bag.label").alias("labels"),
        col("bag.uses").alias("label_counts"),
        "n_labels",
        "n_tags",
    )


def game_label_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each game's labels per channel for use in text-processing tools."""
    return build_label_texts(build_game_labels(Catalogue.read(spark, data_dir)))


def provider_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per channel, game, provider and classification."""
    return get_provider_classes(read_source(spark, data_dir, "games"))


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct games for each raw label, by channel and origin."""
    return (
        build_game_labels(Catalogue.read(spark, data_dir))
        .groupBy(*CHANNEL_KEY, "origin", "label")
        .agg(
            count("*").alias("n_uses"), count_distinct("walletgameid").alias("n_games")
        )
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weights per channel, game and term, used to compute all distances."""
    return SimilarityModel.read(spark, data_dir).weights.select(
        *GAME_KEY, "term", "tf", "weight"
    )


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the IDF of each term per channel and persist it for later scoring."""
    store = TermStatisticsStore(spark, new_scratch_table_name(spark, "term_statistics"))
    store.save(SimilarityModel.read(spark, data_dir).statistics)
    return store.read()


def damped_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term statistics with the curated providers and tags down-weighted."""
    damping = Damping(read_source(spark, data_dir, "damped_labels"))
    return SimilarityModel(Catalogue.read(spark, data_dir), damping=damping).statistics


def hashed_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TF-IDF weights over a fixed number of hash buckets, for consumers with no vocabulary."""
    return compute_hashed_weights(SimilarityModel.read(spark, data_dir))


def hash_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report term collisions at several hash widths to help choose one."""
    labels = build_game_labels(Catalogue.read(spark, data_dir))
    labels = materialize(labels.select(*CHANNEL_KEY, "label").distinct())
    width_literals = [lit(item) for entry in REPORTED_WIDTHS.items() for item in entry]
    widths_per_channel = labels.groupBy(*CHANNEL_KEY).agg(
        create_map(*width_literals, lit("labels"), count("*") + 1).alias("widths")
    )
    terms = labels.select(
        *CHANNEL_KEY, explode(split_at_whitespace("label")).alias("term")
    )
    bucket_loads = (
        terms.distinct()
        .join(broadcast(widths_per_channel), CHANNEL_KEY)
        .select(*CHANNEL_KEY, "term", explode("widths").alias("setting", "width"))
        .groupBy(*CHANNEL_KEY, "setting", "width", term_bucket(col("width")))
        .agg(count("*").alias("load"))
    )
    return bucket_loads.groupBy(*CHANNEL_KEY, "setting", "width").agg(
        F.sum("load").alias("n_terms"),
        count("*").alias("used_buckets"),
        (F.sum("load") - count_if(col("load") == 1)).alias("colliding_terms"),
    )


def sample_game_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms and weights of the games on the 'sample' list for manual inspection."""
    model = SimilarityModel.read(spark, data_dir)
    sample_games = get_games_on_list(
        read_source(spark, data_dir, "listed_games"), "sample"
    )
    vectors = (
        model.weights.join(sample_games, "walletgameid", "left_semi")
        .groupBy(*GAME_KEY)
        .agg(sort_array(collect_list(struct("term", "weight"))).alias("entries"))
    )
    sample_keys = sample_games.withColumn(
        "devicetype", explode(lit(list(model.rules.channels)))
    )
    return sample_keys.join(vectors, GAME_KEY, "left").select(
        *GAME_KEY,
        col("entries").isNotNull().alias("found"),
        col("entries.term").alias("terms"),
        col("entries.weight").alias("weights"),
        l2_norm("entries.weight").alias("norm"),
    )
