"""Check that approximate and hashed results match exact results within their stated tolerances."""

import logging
import math

import numpy as np
import pyarrow as pa
import pytest

from gamekin.functions.distances import SearchConfig
from gamekin.learning.feature_stages import ml_feature_vectors, similar_games_hashed
from gamekin.operators.cells import (
    find_exact_neighbours_in_cells,
    find_approx_neighbours_in_cells,
)
from gamekin.operators.champions import search_champion_lists
from gamekin.operators.lists import explode_to_pairs
from gamekin.operators.neighbours import nearest
from gamekin.plans import (
    content_sql,
    features_sql,
    model_sql,
    similar_sql,
    tag_patterns_sql,
)
from gamekin.plans.estimates import (
    PERCENTILES,
    estimate_distance_percentiles,
    distance_quantiles,
    embedding_neighbours_approx,
    similar_games_approx,
)
from gamekin.plans.features import (
    HASH_WIDTH,
    hash_width_report,
    hashed_tfidf_vectors,
    build_label_texts,
)
from gamekin.plans.model import SimilarityModel
from gamekin.plans.tag_patterns import reskin_pairs_approx, tag_reach_approx
from gamekin.session import settings_applied
from gamekin.sources.workspace import materialize
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables

GAME_KEYS = ["devicetype", "walletgameid"]


def run_reference_query(data_dir, query):
    return run_sql(data_dir, query).to_pandas()


def validate_and_mark_hits(actual, exact_pairs, query_cols, neighbour_col, k):
    """Validate neighbour counts, ranks and distances; flag hits within the exact k-th distance."""
    top_k_distances = (
        exact_pairs.sort_values("distance")
        .groupby(query_cols)
        .head(k)
        .groupby(query_cols)["distance"]
    )
    assert (
        actual.groupby(query_cols)[neighbour_col].nunique().to_dict()
        == top_k_distances.size().to_dict()
    )
    ordered = actual.sort_values(["distance", neighbour_col], ascending=[True, False])
    assert (ordered.groupby(query_cols).cumcount() + 1 == ordered.rn).all()
    joined = actual.merge(
        exact_pairs, "left", on=[*query_cols, neighbour_col], suffixes=("", "_true")
    )
    np.testing.assert_allclose(
        joined.distance, joined.distance_true, rtol=0, atol=1.01e-6
    )
    joined = joined.join(top_k_distances.max().rename("last"), on=query_cols)
    return joined.assign(hit=joined.distance <= joined["last"])


def test_approx_similar_games_meet_recall_target(spark, data_dir):
    exact_pairs = run_reference_query(
        data_dir, f"{model_sql.WITH_LISTS} SELECT * FROM pairs"
    )
    actual = similar_games_approx(spark, data_dir).toArrow().to_pandas()
    evaluated = validate_and_mark_hits(
        actual, exact_pairs, ["devicetype", "game1"], "game2", 50
    )
    assert evaluated.groupby("devicetype").hit.mean().min() >= 0.9


def test_approx_embedding_neighbours_meet_recall_target_and_are_deterministic(
    spark, data_dir
):
    query = "SELECT vec_id, neighbour_id, round(plain, 6) AS distance FROM pairs"
    exact_pairs = run_reference_query(
        data_dir, f"{content_sql.WITH_EMBEDDING_PAIRS} {query}"
    )
    actual = embedding_neighbours_approx(spark, data_dir).toArrow()
    assert (
        validate_and_mark_hits(
            actual.to_pandas(), exact_pairs, ["vec_id"], "neighbour_id", 20
        ).hit.mean()
        >= 0.85
    )
    assert_same_rows(embedding_neighbours_approx(spark, data_dir), actual)


def make_clustered_vectors(spark, n_vectors, is_dense):
    """Generate vectors in clusters of 30. Sparse vectors mix cluster-specific and global terms."""
    rng = np.random.default_rng(0)
    cluster_ids = np.arange(n_vectors) // 30
    terms = np.tile(np.arange(8), (n_vectors, 1))
    weights = rng.uniform(1, 2, terms.shape)
    if is_dense:
        weights += rng.normal(0, 3, terms.shape)[cluster_ids]
    else:
        terms[:, 4:] += 4 * cluster_ids[:, None]
    columns = [0 * cluster_ids, np.arange(n_vectors), list(terms), list(weights)]
    return materialize(
        spark.createDataFrame(pa.table(columns, ["all", "id", "terms", "weights"]))
    )


@pytest.mark.parametrize("is_dense", [False, True])
def test_comparisons_per_query_scale_sublinearly(spark, caplog, is_dense):
    def count_comparisons_per_query(n_vectors):
        vectors = make_clustered_vectors(spark, n_vectors, is_dense)
        caplog.clear()
        with caplog.at_level(logging.DEBUG, "gamekin.operators.tiles"):
            if is_dense:
                find_approx_neighbours_in_cells(vectors, 10, ["all"])
            else:
                search_champion_lists(vectors, SearchConfig(10), ["all"], 0.95)
        _calibration_count, *search_counts = (
            record.args[0] for record in caplog.records
        )
        return sum(search_counts) / n_vectors

    assert count_comparisons_per_query(9_600) < 5 * count_comparisons_per_query(600)


def test_exact_cell_search_prunes_most_pairs_on_clustered_data(spark, caplog):
    vectors = make_clustered_vectors(spark, 1_200, True).selectExpr(
        "*", "array(id div 45) AS groups"
    )
    config = SearchConfig(10, bonus=0.5)
    limits = {
        "spark.gamekin.search.scanRows": "0",
        "spark.gamekin.search.tileRows": "100",
    }
    with settings_applied(spark, limits), caplog.at_level(
        logging.DEBUG, "gamekin.operators.tiles"
    ):
        actual = explode_to_pairs(
            find_exact_neighbours_in_cells(vectors, vectors, config, ["all"])
        )
    assert sum(record.args[0] for record in caplog.records) < 0.15 * 1_200**2
    assert_same_rows(actual, nearest(vectors, vectors, config, ["all"]))


def assert_percentiles(actual, data_dir, tolerance):
    query = (
        "SELECT devicetype, round(plain, 6) AS distance FROM pairs WHERE game1 < game2"
    )
    population = (
        run_reference_query(data_dir, f"{model_sql.WITH_LISTS} {query}")
        .groupby("devicetype")
        .distance
    )
    assert sorted(row.pct for row in actual) == sorted(2 * PERCENTILES)
    for row in actual:
        distances = population.get_group(row.devicetype)
        assert row.n_pairs == len(distances)
        assert 100 * (distances < row.distance).mean() <= row.pct + tolerance
        assert 100 * (distances <= row.distance).mean() >= row.pct - tolerance


def test_percentiles_are_exact_for_small_catalogue(spark, awkward_dir):
    assert_percentiles(
        distance_quantiles(spark, awkward_dir).collect(), awkward_dir, 1e-9
    )


def test_sampled_percentiles_are_within_four_standard_errors(spark, sample_dir):
    vectors = SimilarityModel.read(spark, sample_dir).vectors
    actual = estimate_distance_percentiles(
        vectors, PERCENTILES, sampled_pairs=40_000
    ).collect()
    assert_percentiles(actual, sample_dir, 4 * 50 / math.sqrt(40_000))


def test_approx_reskin_pairs_meet_recall_target_without_false_positives(
    spark, data_dir
):
    actual = collect_rows(reskin_pairs_approx(spark, data_dir))
    exact_pairs = set(
        collect_rows(run_sql(data_dir, tag_patterns_sql.ALL_RESKIN_PAIRS))
    )
    assert len(set(actual)) == len(actual) >= 0.95 * len(exact_pairs) > 0
    assert {pair for pair in exact_pairs if pair[3] == 1} <= set(actual) <= exact_pairs


def test_approx_tag_reach_is_within_five_percent(spark, data_dir):
    actual = tag_reach_approx(spark, data_dir).toArrow()
    expected = run_sql(data_dir, tag_patterns_sql.EXACT_TAG_REACH)
    for row, expected_row in zip(
        sorted(collect_rows(actual)), sorted(collect_rows(expected)), strict=True
    ):
        assert row[:3] == expected_row[:3]
        assert abs(row[3] - expected_row[3]) <= 0.05 * expected_row[3]


def test_hashed_weights_merge_only_colliding_terms(spark, tmp_path):
    common_fields = {"classification": "Slots", "channel": "Desktop,Mobile"}
    tags = [
        {"walletgameid": n % 3, "tagname": f"t{n} T{n // 2}", **common_fields}
        for n in range(6000)
    ]
    data_dir = write_tables(tmp_path, {"game_tags": tags})
    actual = hashed_tfidf_vectors(spark, data_dir).toArrow()
    unhashed_weights = run_sql(data_dir, features_sql.TFIDF_WEIGHTS)
    assert_same_rows(
        actual.select([*GAME_KEYS, "term", "tf"]),
        unhashed_weights.drop_columns("weight"),
    )

    rows = actual.to_pandas()
    assert rows.bucket.between(0, HASH_WIDTH - 1).all()
    assert (rows.groupby("term").bucket.nunique() == 1).all()
    assert (
        rows.bucket_tf == rows.groupby([*GAME_KEYS, "bucket"]).tf.transform("sum")
    ).all()
    assert (rows.bucket_tf > rows.tf).any()
    doc_freq = rows.groupby(["devicetype", "bucket"]).walletgameid.transform("nunique")
    np.testing.assert_allclose(rows.weight, rows.bucket_tf * np.log(4 / (doc_freq + 1)))


def test_hash_width_report_matches_uniform_hashing_expectation(spark, sample_dir):
    query = f"""{model_sql.WITH_FEATURES}
        SELECT devicetype, count(DISTINCT term), count(DISTINCT label)
        FROM (FROM stats UNION ALL BY NAME FROM bag) GROUP BY ALL"""
    counts_by_channel = {
        channel: counts for channel, *counts in collect_rows(run_sql(sample_dir, query))
    }
    report = hash_width_report(spark, sample_dir).collect()
    assert len(report) == 8
    for row in report:
        n_terms, n_labels = counts_by_channel[row.devicetype]
        widths = {
            "small": 1024,
            "medium": 16384,
            "default": 262144,
            "labels": n_labels + 1,
        }
        assert (row.n_terms, row.width) == (n_terms, widths[row.setting])
        expected = row.width * (1 - (1 - 1 / row.width) ** n_terms)
        assert row.used_buckets == pytest.approx(expected, rel=0.05)
        n_collisions = n_terms - row.used_buckets
        assert n_collisions <= row.colliding_terms <= 2 * n_collisions


def test_ml_feature_vectors_match_reference_tfidf_weights(spark, awkward_dir):
    actual = collect_rows(ml_feature_vectors(spark, awkward_dir))
    expected = (
        run_reference_query(awkward_dir, features_sql.TFIDF_WEIGHTS)
        .groupby(GAME_KEYS)
        .weight
    )
    assert len(actual) == expected.ngroups
    for channel, game, _, weights in actual:
        assert sorted(weights) == pytest.approx(
            sorted(expected.get_group((channel, game)))
        )


def test_hashed_neighbours_are_exact_without_collisions(spark, awkward_dir):
    expected = run_sql(awkward_dir, similar_sql.SIMILAR_GAMES_TOP50)
    assert_same_rows(similar_games_hashed(spark, awkward_dir), expected)


def test_label_text_is_chunked_for_games_with_many_labels(spark):
    rows = [("Desktop", -1, label) for label in "cabba"] + [("Desktop", 1, "z")]
    labels = spark.createDataFrame(
        rows, "devicetype string, walletgameid bigint, label string"
    )
    texts = build_label_texts(labels, labels_per_part=3).drop("devicetype")
    assert_same_rows(texts, [(-1, 1, "a a b"), (-1, 2, "b c"), (1, 1, "z")])
