"""Player models: click prediction for recommendations, and collaborative filtering of games."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    log1p,
    when,
)

from gamekin.learning.completion import (
    COPARTITIONED_JOIN_CONF,
    BasketCompletionModel,
    compute_recall,
)
from gamekin.plans.clicks import compute_pair_metrics, load_impressions_and_model
from gamekin.plans.labels import CHANNEL_KEY, get_primary_classes, get_primary_providers
from gamekin.plans.model import SimilarityModel, for_each_channel, filter_channel
from gamekin.plans.plays import PAIR, PLAYER, is_for_training, played_games, read_plays
from gamekin.session import settings_applied
from gamekin.settings import DISPLAYED_NEIGHBOURS
from gamekin.sources.workspace import (
    materialize,
    create_scratch_database,
    new_scratch_path,
)

log = logging.getLogger(__name__)

_HASH_WIDTH = 4096
_MIN_PROBABILITY = 1e-9


def get_click_features() -> dict[str, Column]:
    """Return the click model's categorical features. Null is treated as its own category."""
    features = {
        "device": col("devicetype"),
        "rank": col("rn"),
        "distance_step": floor(4 * log1p("distance")),
        "cosine_step": floor(10 * col("cosine")),
        "shares_special": col("special"),
        "same_provider": col("provider1") == col("provider2"),
        "same_class": col("class1") == col("class2"),
    }
    return {
        name: coalesce(expr.cast("string"), lit("?")) for name, expr in features.items()
    }


def build_click_examples(impressions: DataFrame, model: SimilarityModel) -> DataFrame:
    """Return each impression's id, timestamp, click label and `get_click_features` columns."""
    games = model.catalogue.games
    impressions = materialize(impressions)
    game_attrs = materialize(
        get_primary_providers(games).join(
            get_primary_classes(games), "walletgameid", "full"
        )
    )
    return (
        impressions.join(compute_pair_metrics(impressions, model), PAIR, "left")
        .join(game_attrs.toDF("game1", "provider1", "class1"), "game1", "left")
        .join(game_attrs.toDF("game2", "provider2", "class2"), "game2", "left")
        .withColumns(get_click_features())
        .select("impressionid", "shownat", "clicked", *get_click_features())
    )


def train_click_model(examples: DataFrame, path: str) -> None:
    """Fit a count-weighted logistic regression on grouped `examples` and save it to a new `path`.

    One pseudo-observation per class prevents a degenerate model when the log has no clicks.
    """
    feature_cols = list(get_click_features())
    label = col("clicked").cast("bigint").alias("label")
    pseudo_counts = examples.sparkSession.range(2).select(
        *(lit("?") for _ in feature_cols), "id", lit(1)
    )
    stages = [
        FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=_HASH_WIDTH
        ),
        LogisticRegression(
            weightCol="count", regParam=1e-4, standardization=False, maxIter=40
        ),
    ]
    counts = materialize(
        examples.groupBy(*feature_cols, label).count().union(pseudo_counts)
    )
    Pipeline(stages=stages).fit(counts).save(path)


def predict_clicks(examples: DataFrame, path: str) -> DataFrame:
    """Add the saved model's click `probability`, kept strictly between 0 and 1."""
    probability = (
        _MIN_PROBABILITY
        + (1 - 2 * _MIN_PROBABILITY) * vector_to_array(col("probability"))[1]
    )
    predictions = PipelineModel.load(path).transform(examples)
    return predictions.select(
        *examples.columns, F.round(probability, 12).alias("probability")
    )


def compute_log_losses(
    predictions: DataFrame, training: DataFrame
) -> tuple[float | None, float | None]:
    """Return the mean log loss of the predictions and of a smoothed per-rank CTR baseline."""

    def log_loss(prob_col: str) -> Column:
        return avg(
            -F.log(when(col("clicked"), col(prob_col)).otherwise(1 - col(prob_col)))
        )

    smoothed_ctr = ((count_if("clicked") + 1) / (count("*") + 2)).alias("rate")
    with_baseline = predictions.join(
        materialize(training.groupBy("rank").agg(smoothed_ctr)), "rank", "left"
    )
    return tuple(
        with_baseline.fillna(0.5, "rate")
        .agg(log_loss("probability"), log_loss("rate"))
        .first()
    )


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict click probabilities for the last week's impressions, training on earlier ones."""
    examples = materialize(
        build_click_examples(*load_impressions_and_model(spark, data_dir))
    )
    is_train = is_for_training("shownat")
    path = new_scratch_path(spark, "click_model")
    train_click_model(examples.where(is_train), path)
    predictions = materialize(predict_clicks(examples.where(~is_train), path))
    losses = compute_log_losses(predictions, examples.where(is_train))
    log.info("Log loss on the test impressions: %s, and by rank alone: %s", *losses)
    return predictions.select("impressionid", "clicked", "probability")


def player_taste_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new games per player by collaborative filtering, evaluated on the last week."""
    plays, model = read_plays(spark, data_dir)
    is_train = is_for_training("playedat")
    train = played_games(plays.where(is_train))
    test = played_games(plays.where(~is_train))

    def recommend_for_channel(channel: str) -> DataFrame:
        recommender = BasketCompletionModel(spark, create_scratch_database(spark))
        recommender.fit(filter_channel(train, channel))
        return recommender.propose(
            filter_channel(train, channel), DISPLAYED_NEIGHBOURS, ties=desc("item")
        )

    # Set the config around all channels, so the first to finish does not reset it for the other.
    with settings_applied(spark, COPARTITIONED_JOIN_CONF):
        recommendations = for_each_channel(model, recommend_for_channel)
    ground_truth = test.join(
        train.drop("basket").distinct(), [*CHANNEL_KEY, "item"], "left_semi"
    )
    ground_truth = ground_truth.join(train, train.columns, "left_anti")
    log.info(
        "Share of the discoveries proposed: %s",
        compute_recall(ground_truth, recommendations),
    )
    return recommendations.toDF(*PLAYER, "rn", "walletgameid", "score")
