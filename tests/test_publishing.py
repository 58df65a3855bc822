"""Tests for how the publishing entry points update the target table, including on failure."""

import logging
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from gamekin.plans.publishing import (
    add_customer_groups,
    publish_similar_games,
    get_published_table,
    read_published,
    republish_channel,
    withdraw_recommendations,
    write_trial_list,
)
from gamekin.sources.catalogue import SourceError
from gamekin.sources.tables import WriteError
from gamekin.sources.workspace import new_scratch_table_name, get_shared_dir
from tests.support import assert_same_rows, collect_rows, source

OLD, NEW = "2023-12-31", "2024-01-01"


def customer_groups(spark, *rows):
    return source(spark, "customer_groups", "tablename brandid countrycode", list(rows))


@pytest.fixture(scope="module")
def groups(spark):
    return customer_groups(spark, ("east", 1, None))


@pytest.fixture(scope="module")
def old_rows(spark, catalogue, groups):
    table_name = new_scratch_table_name(spark, "first")
    publish_similar_games(*catalogue, groups, table_name, OLD)
    return read_published(spark, table_name)


@pytest.fixture
def target(spark, old_rows):
    """Create a table with the previous day's output and return its name."""
    table_name = new_scratch_table_name(spark, "published")
    get_published_table(spark, table_name).overwrite(old_rows)
    return table_name


def content(spark, table_name):
    return Counter(
        collect_rows(spark.table(table_name).select("devicetype", "rundate"))
    )


def get_partition_files(spark, table_name, path_filter=""):
    return {
        path for path in spark.table(table_name).inputFiles() if path_filter in path
    }


def test_missing_sources_are_reported_and_leave_target_unchanged(
    spark, catalogue, target, caplog
):
    files_before = get_partition_files(spark, target)
    with pytest.raises(
        SourceError, match="games.providername is missing.*customer_groups"
    ):
        publish_similar_games(
            catalogue.tags, catalogue.games.drop("providername"), None, target
        )
    with pytest.raises(SourceError, match="game_tags is missing"):
        write_trial_list(None, catalogue.games, catalogue.games, target)
    assert get_partition_files(spark, target) == files_before
    assert "Nothing is published" in caplog.text


def test_failed_write_is_reported_and_preserves_existing_rows(
    spark, old_rows, target, caplog
):
    failing_expr = when(col("rn") < 5, NEW).otherwise(
        raise_error(lit("a made-up failure"))
    )
    with pytest.raises(WriteError, match="a made-up failure"):
        get_published_table(spark, target).replace_parts(
            old_rows.withColumn("rundate", failing_expr)
        )
    assert_same_rows(read_published(spark, target), old_rows)
    assert "Could not write to table" in caplog.text


def test_resuming_completed_run_is_noop(spark, catalogue, groups, target):
    files_before = get_partition_files(spark, target)
    run_log_df = publish_similar_games(*catalogue, groups, target, OLD, resume=True)
    assert collect_rows(run_log_df.select("scope", "n_published", "n_served")) == [
        ("run", 0, 46)
    ]
    assert get_partition_files(spark, target) == files_before


def test_republishing_channel_leaves_other_partition_unchanged(
    spark, catalogue, groups, target
):
    desktop_files = get_partition_files(spark, target, "=Desktop")
    for _ in range(2):
        republish_channel(catalogue, groups, target, "Mobile", NEW)
        assert content(spark, target) == {("Desktop", OLD): 40, ("Mobile", NEW): 6}
    assert get_partition_files(spark, target, "=Desktop") == desktop_files


def test_publishing_without_customer_groups_empties_target(spark, catalogue, target):
    publish_similar_games(*catalogue, customer_groups(spark), target, NEW)
    assert spark.table(target).isEmpty()


def test_add_customer_groups_appends_idempotently(spark, target):
    groups_df = customer_groups(
        spark, ("east", 1, None), (None, 2, "XA"), (None, 2, "XA")
    )
    files_before = get_partition_files(spark, target)
    add_customer_groups(groups_df, target)
    files_after = get_partition_files(spark, target)
    add_customer_groups(groups_df, target)
    assert files_before < files_after == get_partition_files(spark, target)
    assert dict(spark.table(target).groupBy("brandid").count().collect()) == {
        1: 46,
        2: 92,
    }


def test_new_group_does_not_inherit_duplicates_from_existing_group(
    spark, old_rows, target
):
    get_published_table(spark, target).append(old_rows)
    add_customer_groups(customer_groups(spark, (None, 2, "XA")), target)
    assert dict(spark.table(target).groupBy("brandid").count().collect()) == {
        1: 92,
        2: 46,
    }


def test_rejects_table_with_different_partitioning(spark, catalogue, groups, old_rows):
    table_name = new_scratch_table_name(spark, "by_date")
    old_rows.write.saveAsTable(table_name, format="orc", partitionBy="rundate")
    with pytest.raises(WriteError, match="not partitioned by devicetype"):
        publish_similar_games(*catalogue, groups, table_name, NEW)
    assert_same_rows(spark.table(table_name), old_rows)


def test_unpartitioned_table_is_overwritten_and_keeps_its_layout(
    spark, catalogue, groups, old_rows
):
    table_name = new_scratch_table_name(spark, "unpartitioned")
    old_rows.replace("Mobile", "Retail").write.saveAsTable(table_name, format="orc")
    publish_similar_games(*catalogue, groups, table_name, NEW)
    assert_same_rows(spark.table(table_name), old_rows.withColumn("rundate", lit(NEW)))


def test_withdraw_empties_table_without_dropping_it(spark, target):
    withdraw_recommendations(spark, target)
    assert read_published(spark, target).isEmpty()


def test_publishing_cleans_up_intermediate_tables(spark, catalogue, groups, target):
    paths_before = set(Path(get_shared_dir(spark)).iterdir())
    publish_similar_games(*catalogue, groups, target, NEW)
    assert set(Path(get_shared_dir(spark)).iterdir()) == paths_before
