"""Hashed TF-IDF as Spark ML stages, for models that are built from ML pipelines."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, unwrap_udt

from gamekin.learning.inputs import to_ml_vectors
from gamekin.operators.neighbours import nearest
from gamekin.operators.projection import to_sparse_rows
from gamekin.plans.features import HASH_WIDTH, build_label_texts
from gamekin.plans.labels import (
    CHANNEL_KEY,
    GAME_KEY,
    build_game_labels,
    filter_candidates,
    build_tag_markers,
)
from gamekin.plans.model import (
    LIST_COLUMNS,
    SimilarityModel,
    to_game_pairs,
    for_each_channel,
    filter_channel,
)
from gamekin.sources.workspace import materialize, new_scratch_path


def fit_feature_stages(
    texts: DataFrame, path: str, width: int = HASH_WIDTH
) -> DataFrame:
    """Fit a TF-IDF pipeline on `text`, save it to `path` and return the `features` of each `id`.

    Tokenization matches the rest of the library. Term counts are summed over all texts of an `id`.
    """
    tokenizer = RegexTokenizer(
        inputCol="text",
        outputCol="words",
        pattern=r"(?<!\S)\S*",
        gaps=False,
        minTokenLength=0,
    )
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=width)
    entries = (
        hashing_tf.transform(tokenizer.transform(texts))
        .select("id", unwrap_udt("counts").alias("counts"))
        .select("id", inline(arrays_zip("counts.indices", "counts.values")))
        .toDF("id", "column", "weight")
    )
    counts = to_ml_vectors(to_sparse_rows(entries), width).withColumnRenamed(
        "features", "counts"
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(counts)
    PipelineModel([tokenizer, hashing_tf, idf_model]).save(path)
    return idf_model.transform(counts).select("id", "features")


def build_hashed_vectors(model: SimilarityModel) -> DataFrame:
    """Return the hashed TF-IDF `buckets` and `weights` of each labelled game, per channel."""
    texts = build_label_texts(build_game_labels(model.catalogue, model.rules))
    texts = materialize(texts.withColumnRenamed("walletgameid", "id"))

    def vectorize_channel(channel: str) -> DataFrame:
        channel_texts = filter_channel(texts, channel)
        if channel_texts.isEmpty():
            schema = "walletgameid bigint, buckets array<int>, weights array<double>"
            return model.spark.createDataFrame([], schema)
        vectors = fit_feature_stages(
            channel_texts, new_scratch_path(model.spark, "feature-stages")
        )
        vector_struct = unwrap_udt("features")
        vectors = vectors.select(
            "id", vector_struct["indices"], vector_struct["values"]
        )
        return vectors.toDF("walletgameid", "buckets", "weights")

    return for_each_channel(model, vectorize_channel)


def ml_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the ML stages per channel, and return each game's `buckets` and `weights`."""
    return build_hashed_vectors(SimilarityModel.read(spark, data_dir))


def similar_games_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's 50 nearest neighbours by hashed TF-IDF, where colliding terms are merged."""
    model = SimilarityModel.read(spark, data_dir)
    vectors = build_hashed_vectors(model).join(
        filter_candidates(build_tag_markers(model.catalogue.tags)), GAME_KEY
    )
    terms = col("buckets").cast("array<bigint>").alias("terms")
    vectors = materialize(
        vectors.select(
            *CHANNEL_KEY, col("walletgameid").alias("id"), terms, "weights", "groups"
        )
    )
    return to_game_pairs(nearest(vectors, vectors, model.search(), CHANNEL_KEY)).select(
        *LIST_COLUMNS
    )
