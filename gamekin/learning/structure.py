"""Unsupervised models of each channel's games: clustering, dimensionality reduction and topics."""

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from gamekin.learning.inputs import to_ml_vectors, get_normalized_weights
from gamekin.operators.projection import (
    MODEL_COLUMNS,
    fit_projection,
    to_folded_rows,
    project,
    assign_term_columns,
)
from gamekin.operators.skew import top_k_per_group
from gamekin.operators.tfidf import normalize_vectors
from gamekin.plans.labels import GAME_KEY
from gamekin.plans.model import SimilarityModel, for_each_channel, filter_channel
from gamekin.sources.tables import OrcTable
from gamekin.sources.workspace import materialize, new_scratch_table_name

N_CLUSTERS = 20
N_COORDINATES = 16
N_TOPICS = 24

_SEED = 7
# Clustering converges once at most this fraction of games is closer to another centroid.
_MISASSIGNED_FRACTION = 0.02

# Number of LDA training passes over all games.
_LDA_ITERATIONS = 15
# Game vectors are scaled to this norm, equivalent to 36 words, so that none can dominate a topic.
_LDA_DOC_LENGTH = 6.0


def fit_clusters(
    weights: DataFrame, n_clusters: int, width: int = MODEL_COLUMNS
) -> DataFrame:
    """Run k-means on a weight table and return each `id`'s `cluster_id` and centroid `distance`.

    Spark ML first clusters the vectors folded into `width` columns. Lloyd iterations on the
    long-format table, where every term is its own dimension, then correct misassigned games.
    """
    term_columns = assign_term_columns(weights, width)
    width = min(term_columns.count(), width)
    if width == 0:
        return weights.select(
            "id", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    vectors = to_ml_vectors(to_folded_rows(weights, term_columns), width)
    kmeans = KMeans(
        k=n_clusters, predictionCol="cluster_id", maxIter=30, tol=2e-3, seed=_SEED
    )
    assignments = materialize(
        kmeans.fit(vectors).transform(vectors).select("id", "cluster_id")
    )

    assigned_sq_dist = col("squares")[col("cluster_id")]
    min_sq_dist = array_min("squares")
    while True:
        centroids = materialize(cluster_centres(weights, assignments))
        with_distances = materialize(
            assignments.join(
                _squared_centroid_distances(weights, centroids, n_clusters), "id"
            )
        )
        if (
            with_distances.agg(
                avg((assigned_sq_dist > min_sq_dist + 1e-12).cast("int"))
            ).first()[0]
            <= _MISASSIGNED_FRACTION
        ):
            distance = sqrt(greatest(assigned_sq_dist, lit(0.0))).alias("distance")
            return with_distances.select("id", "cluster_id", distance)
        nearest_cluster = (array_position("squares", min_sq_dist) - 1).cast("int")
        assignments = with_distances.select("id", nearest_cluster.alias("cluster_id"))


def cluster_centres(weights: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute centroids as the mean weight, `centre`, of each term in each cluster."""
    cluster_sizes = assignments.groupBy("cluster_id").count()
    return (
        weights.join(assignments, "id")
        .groupBy("cluster_id", "term")
        .agg(F.sum("weight").alias("total"))
        .join(broadcast(cluster_sizes), "cluster_id")
        .select("cluster_id", "term", (col("total") / col("count")).alias("centre"))
    )


def fit_topic_distributions(
    weights: DataFrame, n_topics: int, width: int = MODEL_COLUMNS
) -> DataFrame:
    """Fit a latent Dirichlet allocation topic model on a materialized long-format weight table.

    Returns one row per `id` and `topic`, with its `share` and the topic's five most distinctive
    `top_terms`. An id's shares sum to 1, and are uniform if it has no positive weight.
    """
    term_columns = assign_term_columns(weights, width)
    positive_weights = weights.where(col("weight") > 0)
    distributions = weights.select("id").distinct()
    shares = lit([1 / n_topics] * n_topics)
    if not positive_weights.isEmpty():
        rows = to_folded_rows(positive_weights, term_columns).withColumnRenamed(
            "values", "weights"
        )
        rows = normalize_vectors(rows, _LDA_DOC_LENGTH).withColumnRenamed(
            "weights", "values"
        )
        vectors = to_ml_vectors(rows, min(term_columns.count(), width))
        lda = LDA(k=n_topics, maxIter=_LDA_ITERATIONS, learningOffset=1.0, seed=_SEED)
        topics = lda.setSubsamplingRate(1.0).fit(vectors).transform(vectors)
        learned = topics.select(
            "id", vector_to_array(col("topicDistribution")).alias("learned")
        )
        distributions = distributions.join(learned, "id", "left")
        shares = coalesce("learned", shares)
    distributions = materialize(distributions.select("id", shares.alias("shares")))
    return (
        distributions.select("id", posexplode("shares").alias("topic", "share"))
        .join(
            broadcast(_get_top_topic_terms(positive_weights, distributions, n_topics)),
            "topic",
            "left",
        )
        .select(
            "id", "topic", "share", coalesce("top_terms", array()).alias("top_terms")
        )
    )


def game_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 clusters per channel, save the centroids and return assignments with distances."""
    model = SimilarityModel.read(spark, data_dir)
    weights = get_normalized_weights(model)
    assignments = for_each_channel(
        model,
        lambda channel: fit_clusters(filter_channel(weights, channel), N_CLUSTERS),
    )

    def compute_centroids(channel: str) -> DataFrame:
        return cluster_centres(
            filter_channel(weights, channel), filter_channel(assignments, channel)
        )

    centroid_table = OrcTable(spark, new_scratch_table_name(spark, "cluster_centres"))
    centroid_table.overwrite(for_each_channel(model, compute_centroids))
    return assignments.withColumnRenamed("id", "walletgameid")


def compact_game_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each game onto 16 principal components, saving the projection for future games."""
    model = SimilarityModel.read(spark, data_dir)
    weights = get_normalized_weights(model)
    projection_table = OrcTable(spark, new_scratch_table_name(spark, "projection"))

    def fit_channel(channel: str) -> DataFrame:
        return fit_projection(filter_channel(weights, channel), N_COORDINATES)

    def project_channel(channel: str) -> DataFrame:
        projection = filter_channel(projection_table.read(), channel)
        return project(filter_channel(weights, channel), projection, N_COORDINATES)

    projection_table.overwrite(for_each_channel(model, fit_channel))
    return for_each_channel(model, project_channel).withColumnRenamed(
        "id", "walletgameid"
    )


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's topic distribution, fitted across channels for consistent topics."""
    model = SimilarityModel.read(spark, data_dir)
    idf = when(col("term") != "", col("weight") / col("tf")).otherwise(0.0)
    idf_weights = (
        model.weights.join(model.candidate_ids, GAME_KEY)
        .groupBy(col("walletgameid").alias("id"), "term")
        .agg(F.max(idf).alias("weight"))
    )
    return fit_topic_distributions(
        materialize(idf_weights), N_TOPICS
    ).withColumnRenamed("id", "walletgameid")


def _squared_centroid_distances(
    weights: DataFrame, centroids: DataFrame, n_clusters: int
) -> DataFrame:
    """Return each `id`'s squared centroid distances as `squares`, with null for empty clusters."""
    weight = col("weight")
    centroid = col("centre")
    cluster_ids = list(range(n_clusters))
    sq_norms = dict(
        centroids.groupBy("cluster_id").agg(F.sum(centroid * centroid)).collect()
    )
    centroids_by_term = (
        centroids.groupBy("term")
        .pivot("cluster_id", cluster_ids)
        .sum("centre")
        .fillna(0.0)
    )
    sq_dists = [
        F.sum(weight * (weight - 2 * col(f"{n}"))) + sq_norms.get(n)
        for n in cluster_ids
    ]
    joined = weights.join(materialize(centroids_by_term), "term")
    return joined.groupBy("id").agg(array(*sq_dists).alias("squares"))


def _get_top_topic_terms(
    weights: DataFrame, distributions: DataFrame, n_topics: int
) -> DataFrame:
    """Return each `topic`'s `top_terms`: those with high weight in it and low weight elsewhere."""
    masses = [F.sum(col("weight") * col("shares")[topic]) for topic in range(n_topics)]
    topic_terms = (
        weights.join(distributions, "id")
        .groupBy("term")
        .agg(F.sum("weight").alias("total"), array(*masses).alias("masses"))
        .select("term", "total", posexplode("masses").alias("topic", "mass"))
    )
    relevance = F.round(F.pow("mass", 3) / F.pow("total", 2), 9)
    sorted_terms = sort_array(collect_list(struct("rn", "term")))["term"]
    top_terms = top_k_per_group(topic_terms, ["topic"], [relevance.desc(), "term"], 5)
    return top_terms.groupBy("topic").agg(sorted_terms.alias("top_terms"))
