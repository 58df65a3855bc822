"""Validate trained models against dense NumPy references and held-out data."""

import logging
import random
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import asc, exists

from gamekin.learning.classes import classification_model
from gamekin.learning.completion import BasketCompletionModel
from gamekin.learning.feature_stages import ml_feature_vectors
from gamekin.learning.structure import (
    compact_game_vectors,
    game_clusters,
    fit_clusters,
    tag_topics,
    fit_topic_distributions,
)
from gamekin.learning.tags import tag_completion_model, tag_embeddings
from gamekin.operators.projection import fit_projection, project
from gamekin.plans.model_sql import CLASSES, WITH_FEATURES
from gamekin.plans.tag_patterns_sql import WITH_TAG_SETS
from gamekin.sources.workspace import materialize, create_scratch_database
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables

N_THEMES = 4


def build_normalized_matrices(data_dir):
    """Yield each channel and its weight matrix, with one L2-normalized row per candidate game."""
    query = f"{WITH_FEATURES} SELECT * FROM weights JOIN candidates USING (devicetype, walletgameid)"
    for channel, weights in run_sql(data_dir, query).to_pandas().groupby("devicetype"):
        matrix = weights.pivot(
            index="walletgameid", columns="term", values="weight"
        ).fillna(0)
        yield channel, matrix.div(np.linalg.norm(matrix, axis=1), axis=0).dropna()


def align_to_matrix(result, channel, matrix):
    rows = result[result.devicetype == channel].set_index("walletgameid").sort_index()
    assert list(rows.index) == list(matrix.index)
    return rows


def tag_sets(data_dir):
    query = (
        "SELECT walletgameid, list(tagname ORDER BY tagname) FROM tag_sets GROUP BY ALL"
    )
    return dict(collect_rows(run_sql(data_dir, f"{WITH_TAG_SETS} {query}")))


@pytest.fixture(scope="module")
def themed_dir(tmp_path_factory):
    """Write a dataset where each game has five of its theme's ten tags and one universal tag."""
    rng = random.Random(1)
    tags = [
        {
            "walletgameid": game,
            "tagname": name,
            "classification": "Slots",
            "channel": "Desktop",
        }
        for game in range(1, 401)
        for name in [
            "Autoplay",
            *(f"{game % N_THEMES}-{n}" for n in rng.sample(range(10), 5)),
        ]
    ]
    return write_tables(tmp_path_factory.mktemp("themed"), {"game_tags": tags})


def test_clusters_are_compact_and_report_centroid_distances(spark, data_dir):
    result = game_clusters(spark, data_dir).toArrow().to_pandas()
    for channel, matrix in build_normalized_matrices(data_dir):
        rows = align_to_matrix(result, channel, matrix)
        centroids = matrix.groupby(rows.cluster_id).mean()
        assigned_distances = np.linalg.norm(
            matrix.values - centroids.loc[rows.cluster_id].values, axis=1
        )
        np.testing.assert_allclose(rows.distance, assigned_distances, atol=1e-7)
        centroid_distances = [
            np.linalg.norm(matrix.values - centroid, axis=1)
            for centroid in centroids.values
        ]
        min_distances = np.min(centroid_distances, axis=0)
        assert (assigned_distances <= min_distances + 1e-9).mean() >= 0.95
        assert rows.cluster_id.between(0, 19).all()
        assert len(centroids) >= 15 or len(matrix.drop_duplicates()) < 100
        assert (assigned_distances**2).sum() <= 0.9 * (
            (matrix - matrix.mean()).values ** 2
        ).sum()


def test_compact_vectors_have_near_optimal_explained_variance(spark, data_dir):
    result = compact_game_vectors(spark, data_dir).toArrow().to_pandas()
    for channel, matrix in build_normalized_matrices(data_dir):
        rows = align_to_matrix(result, channel, matrix)
        centred = (matrix - matrix.mean()).values
        coordinates = np.stack(rows.coordinates)
        np.testing.assert_allclose(
            rows.full_norm, np.linalg.norm(centred, axis=1), atol=1e-9
        )
        components = np.linalg.lstsq(centred, coordinates, rcond=1e-10)[0]
        np.testing.assert_allclose(centred @ components, coordinates, atol=1e-8)
        np.testing.assert_allclose(components.T @ components, np.eye(16), atol=1e-6)
        explained_variance = (coordinates**2).sum(axis=0)
        assert (np.diff(explained_variance) <= 1e-9).all()
        assert (
            explained_variance.sum()
            >= 0.95 * (np.linalg.svdvals(centred)[:16] ** 2).sum()
        )


def test_components_beyond_data_rank_are_zero_and_norm_includes_unseen_terms(spark):
    schema = "id int, term string, weight double"
    projection = fit_projection(
        spark.createDataFrame([(1, "a", 1.0), (2, "b", 1.0)], schema), 3
    )
    new_weights = spark.createDataFrame([(3, "a", 1.0), (3, "unseen", 2.0)], schema)
    (row,) = project(new_weights, projection, 3).collect()
    assert np.abs(row.coordinates) == pytest.approx([0.5**0.5, 0, 0])
    assert row.full_norm == pytest.approx(4.5**0.5)


def test_vocabulary_exceeding_feature_limit_preserves_all_terms_and_games(spark):
    # Game 200 has only the lowest-weight term, which it shares with game 1.
    unique_terms = spark.range(70_000).selectExpr(
        "id % 200 AS id", "string(id) AS term", "0.01D AS weight"
    )
    rows = [(n, f"kind {n % 2}", 1.0) for n in range(200)]
    rows += [(1, "rare", 1e-3), (200, "rare", 1e-3)]
    weights = materialize(
        unique_terms.union(
            spark.createDataFrame(rows, unique_terms.schema.simpleString())
        )
    )

    projection = fit_projection(weights, 2)
    assert (
        projection.where(exists("loadings", lambda value: value != 0)).count() == 70_003
    )
    clusters = dict(fit_clusters(weights, 2).select("id", "cluster_id").collect())
    assert len(clusters) == 201 and all(
        clusters[n] != clusters[n + 1] for n in range(199)
    )
    topic_shares = fit_topic_distributions(weights, 2).toPandas().groupby("id").share
    assert (
        len(topic_shares) == 201
        and np.allclose(topic_shares.sum(), 1)
        and topic_shares.max()[200] > 0.5
    )


def test_recommendation_scores_include_all_cooccurring_items(spark):
    rng = np.random.default_rng(0)
    membership = rng.random((60, 150)) < np.linspace(0.5, 0.02, 150)
    baskets = spark.createDataFrame(
        np.argwhere(membership).tolist(), "basket bigint, item bigint"
    )
    model = BasketCompletionModel(spark, create_scratch_database(spark))
    model.fit(baskets := materialize(baskets))

    cooccurrence = membership.T.astype(int) @ membership
    scores = np.round(
        membership
        @ (cooccurrence / (membership.sum(axis=0)[:, None] + 5)) ** 2
        * ~membership,
        9,
    )
    top_items = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    expected = [
        (basket, rank + 1, int(item))
        for (basket, rank), item in np.ndenumerate(top_items)
    ]
    assert_same_rows(model.propose(baskets, 10, asc("item")).drop("score"), expected)


def test_classifier_beats_majority_class_baseline(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "gamekin"):
        result = classification_model(spark, sample_dir).toArrow().to_pandas()
    train_df = result[result.split == "train"]
    test_df = result[result.split == "test"]
    n_errors = (test_df.predicted != test_df.actual).sum()
    assert n_errors <= 0.5 * (test_df.actual != train_df.actual.mode()[0]).sum()
    assert caplog.records[-1].args[0] == pytest.approx(1 - n_errors / len(test_df))


def test_classifier_predicts_known_class_for_every_tagged_game(spark, awkward_dir):
    result = classification_model(spark, awkward_dir).collect()
    tags_by_game = tag_sets(awkward_dir)
    classes = dict(
        collect_rows(run_sql(awkward_dir, f"WITH {CLASSES} SELECT * FROM classes"))
    )
    assert sorted(row.walletgameid for row in result) == sorted(tags_by_game)
    train_classes = {row.actual for row in result if row.split == "train"}
    prediction_by_tag_set = {}
    for game, split, actual, predicted, confidence in result:
        assert actual == classes.get(game)
        assert split == (
            "unlabelled" if actual is None else "train" if game % 5 else "test"
        )
        assert predicted in train_classes and 0 <= confidence <= 1
        assert (
            prediction_by_tag_set.setdefault(tuple(tags_by_game[game]), predicted)
            == predicted
        )


def get_proposals_and_ground_truth(spark, data_dir):
    observed_tags = tag_sets(data_dir)
    held_out_tags = {}
    for game, tags in observed_tags.items():
        if len(tags) >= 5:
            held_out_tags[game] = tags.pop(abs(game) % len(tags))
    proposals = {}
    for row in tag_completion_model(spark, data_dir).orderBy("rn").collect():
        proposals.setdefault(row.walletgameid, []).append(row)
    tag_counts = Counter(tag for tags in observed_tags.values() for tag in tags)
    for game, tags in observed_tags.items():
        rows, candidate_tags = proposals.get(game, []), tag_counts.keys() - set(tags)
        assert [row.rn for row in rows] == list(
            range(1, min(10, len(candidate_tags)) + 1)
        )
        assert len({row.tagname for row in rows} & candidate_tags) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.tagname))
    return (
        proposals,
        observed_tags,
        held_out_tags,
        [tag for tag, _ in tag_counts.most_common()],
    )


def test_tag_completion_beats_popularity_baseline(spark, sample_dir):
    proposals, observed_tags, held_out_tags, popular_tags = (
        get_proposals_and_ground_truth(spark, sample_dir)
    )
    model_hits = baseline_hits = 0
    for game, held_out_tag in held_out_tags.items():
        model_hits += held_out_tag in [row.tagname for row in proposals[game]]
        baseline_hits += (
            held_out_tag
            in [tag for tag in popular_tags if tag not in observed_tags[game]][:10]
        )
    assert model_hits >= 1.5 * baseline_hits


def test_tag_completion_returns_full_lists_for_edge_case_games(spark, awkward_dir):
    get_proposals_and_ground_truth(spark, awkward_dir)


def test_topics_separate_games_by_theme(spark, themed_dir):
    topic_distributions = tag_topics(spark, themed_dir).toArrow().to_pandas()
    assert (
        topic_distributions.groupby("walletgameid")
        .share.sum()
        .between(1 - 1e-9, 1 + 1e-9)
        .all()
    )
    dominant_topics = (
        topic_distributions.sort_values("share").groupby("walletgameid").tail(1)
    )
    assert len(dominant_topics) == 400
    predicted_themes = dominant_topics.top_terms.map(lambda terms: int(terms[0][0]))
    assert (predicted_themes == dominant_topics.walletgameid % N_THEMES).mean() >= 0.95


def test_same_theme_tags_are_nearest_neighbours_in_embedding_space(spark, themed_dir):
    rows_by_tag = {
        row.tagname: row for row in tag_embeddings(spark, themed_dir).collect()
    }
    universal_tag = rows_by_tag.pop("Autoplay")
    assert (universal_tag.n_games, np.linalg.norm(universal_tag.embedding)) == (
        400,
        pytest.approx(1),
    )
    for tag, row in rows_by_tag.items():
        assert np.linalg.norm(row.embedding) == pytest.approx(1)
        assert [related_tag[0] for related_tag in row.related] == [tag[0]] * 5


@pytest.mark.parametrize(
    "job",
    [
        classification_model,
        game_clusters,
        compact_game_vectors,
        tag_topics,
        tag_completion_model,
        tag_embeddings,
        ml_feature_vectors,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_completion_does_not_shuffle_by_basket_and_item(spark):
    rows = [
        (basket, (basket + offset) % 30) for basket in range(60) for offset in range(5)
    ]
    baskets = materialize(spark.createDataFrame(rows, "basket bigint, item bigint"))
    model = BasketCompletionModel(spark, create_scratch_database(spark))
    plans = StringIO()
    model.fit(baskets)

    def explain_and_materialize(df):
        with redirect_stdout(plans):
            df.explain()
        return materialize(df)

    with patch("gamekin.learning.completion.materialize", explain_and_materialize):
        assert model.propose(baskets, 3, asc("item")).count() == 180
    assert "Exchange" in plans.getvalue()
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*basket#[^)]*item#", plans.getvalue()
    )
