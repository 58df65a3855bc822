"""Game classification by k-nearest-neighbour (k-NN) vote or by a trained model."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from gamekin.operators.projection import MODEL_COLUMNS
from gamekin.plans.labels import (
    CHANNEL_KEY,
    GAME_KEY,
    get_distinct_tags,
    get_primary_classes,
)
from gamekin.plans.model import SimilarityModel
from gamekin.settings import DISPLAYED_NEIGHBOURS
from gamekin.sources.catalogue import Catalogue
from gamekin.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

K_GRID = (1, 3, 5, 10, 20, 50)
# Games whose id is a multiple of this are held out as the test set.
TEST_EVERY = 5
# Hashed features per distinct tag. The total is capped at `MODEL_COLUMNS`.
_COLUMNS_PER_TAG = 8


def predict_knn_classes(catalogue: Catalogue, k_values: Sequence[int]) -> DataFrame:
    """Predict each candidate's class by plurality vote of its `k` nearest games, for each `k`.

    Distances use only tags to avoid label leakage. Ties go to the class with the nearest
    neighbour.
    """
    model = SimilarityModel(Catalogue(catalogue.tags, catalogue.games.limit(0)))
    classes = materialize(get_primary_classes(catalogue.games))
    exploded_k = explode(lit(list(k_values)))
    predictions = (
        model.neighbours(max(k_values))
        .withColumnRenamed("game1", "walletgameid")
        .join(classes.toDF("game2", "classification"), "game2")
        .withColumn("k", exploded_k)
        .where(col("rn") <= col("k"))
        .groupBy(*GAME_KEY, "k", "classification")
        .agg(count("*").alias("votes"), F.min("rn").alias("nearest"))
        .groupBy(*GAME_KEY, "k")
        .agg(
            max_by("classification", struct("votes", -col("nearest"))).alias(
                "predicted"
            ),
            F.max("votes").cast("int").alias("votes"),
            F.sum("votes").cast("int").alias("n_voters"),
        )
    )
    return (
        model.candidate_ids.join(
            classes.toDF("walletgameid", "actual"), "walletgameid", "left"
        )
        .withColumn("k", exploded_k)
        .join(predictions, [*GAME_KEY, "k"], "left")
        .fillna(0, ["votes", "n_voters"])
    )


def build_class_examples(catalogue: Catalogue) -> DataFrame:
    """Return each tagged game's `tags`, `actual` class and `split` (train, test or unlabelled)."""
    split = when(col("actual").isNull(), "unlabelled").when(
        col("walletgameid") % TEST_EVERY == 0, "test"
    )
    return (
        get_distinct_tags(catalogue.tags)
        .groupBy("walletgameid")
        .agg(collect_list("tagname").alias("tags"))
        .join(
            get_primary_classes(catalogue.games).toDF("walletgameid", "actual"),
            "walletgameid",
            "left",
        )
        .withColumn("split", split.otherwise("train"))
    )


def train_classifier(train_df: DataFrame, path: str) -> None:
    """Fit a logistic regression of `actual` on hashed `tags` and save it to a new `path`."""
    label_indexer = StringIndexer(inputCol="actual", outputCol="label").fit(train_df)
    n_tags = train_df.select(explode("tags")).distinct().count()
    n_features = min(_COLUMNS_PER_TAG * n_tags, MODEL_COLUMNS)
    stages = [
        HashingTF(inputCol="tags", outputCol="features", numFeatures=n_features),
        LogisticRegression(
            family="multinomial", regParam=1e-3, standardization=False, maxIter=30
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    Pipeline(stages=stages).fit(label_indexer.transform(train_df)).save(path)


def predict_classes(games: DataFrame, path: str) -> DataFrame:
    """Add the saved classifier's `predicted` class and its `confidence` to rows with `tags`."""
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return (
        PipelineModel.load(path)
        .transform(games)
        .select(*games.columns, "predicted", confidence)
    )


def compute_test_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on the test split, or None if it is empty."""
    is_correct = col("predicted").eqNullSafe(col("actual")).cast("int")
    return predictions.where(col("split") == "test").agg(avg(is_correct)).first()[0]


def neighbour_class_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each game by its ten nearest neighbours to impute labels and detect wrong ones."""
    return predict_knn_classes(
        Catalogue.read(spark, data_dir), [DISPLAYED_NEIGHBOURS]
    ).drop("k")


def neighbour_count_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out k-NN accuracy for each `k` and flag the best per channel."""
    scores = (
        predict_knn_classes(Catalogue.read(spark, data_dir), K_GRID)
        .where(col("actual").isNotNull())
        .groupBy(*CHANNEL_KEY, "k")
        .agg(
            count("*").alias("n_games"),
            count_if(col("predicted") == col("actual")).alias("n_correct"),
        )
    )
    rank = row_number().over(
        Window.partitionBy(*CHANNEL_KEY).orderBy(desc("n_correct"), "k")
    )
    accuracy = col("n_correct") / col("n_games")
    return scores.withColumns({"accuracy": accuracy, "is_best": rank == 1})


def classification_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on tags, apply it to all games and log its test accuracy."""
    examples = materialize(build_class_examples(Catalogue.read(spark, data_dir)))
    train_df = examples.where(col("split") == "train")
    if train_df.isEmpty():
        log.warning("There are no classified games to learn from")
        null_columns = ["string(NULL) AS predicted", "double(NULL) AS confidence"]
        return examples.selectExpr("walletgameid", "split", "actual", *null_columns)

    path = new_scratch_path(spark, "classifier")
    train_classifier(train_df, path)
    predictions = predict_classes(examples, path)
    predictions = materialize(
        predictions.select("walletgameid", "split", "actual", "predicted", "confidence")
    )
    log.info("Accuracy on the test games: %s", compute_test_accuracy(predictions))
    return predictions
