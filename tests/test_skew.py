"""Tests for operators that handle skewed keys."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when, xxhash64

from gamekin.operators.skew import (
    find_hot_keys,
    top_k_per_group,
    salted_left_join,
    join_skewed,
    add_row_number,
    salted_cross_join,
    add_running_total,
)
from gamekin.session import settings_applied
from gamekin.sources.workspace import materialize
from tests.support import assert_same_rows, get_executed_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(0, 6000, numPartitions=12).withColumns(
        {"key": key, "place": xxhash64("id") % 50, "amount": col("id") % 7}
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_of_sliced_groups_match_window_sum(skewed):
    order_by = [desc("place"), "id"]
    window_sum = F.sum("amount").over(Window.partitionBy("key").orderBy(*order_by))
    totals_df = add_running_total(skewed, ["key"], order_by, col("amount"), "total")
    assert_same_rows(totals_df, skewed.withColumn("total", window_sum))
    assert "_slice" in get_executed_plan(totals_df)


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_correct_when_hot_group_count_exceeds_limit(spark):
    df = spark.range(150 * 30).withColumn("key", col("id") % 150)
    expected = [(n, n % 150, n // 150 + 1) for n in range(150 * 30)]
    assert_same_rows(add_row_number(df, ["key"], ["id"], "place"), expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    left_df = spark.createDataFrame([(0,), (0,), (1,), (999,), (None,)], "key bigint")
    with settings_applied(spark, {"spark.gamekin.hotGroupRows": "10000"}):
        hot_keys_df = find_hot_keys(skewed, "key")
    joined_df = salted_left_join(left_df, skewed, "key", hot_keys_df)
    assert_same_rows(hot_keys_df, [(0,)])
    assert_same_rows(joined_df, left_df.join(skewed, "key", "left"))
    assert joined_df.where("key = 0").groupBy(spark_partition_id()).count().count() > 1


def test_salted_join_salts_every_hot_key(spark):
    right_df = spark.range(200 * 40).withColumn("key", col("id") % 200)
    skew_settings = {
        "spark.gamekin.hotGroupRows": "1000",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings_applied(spark, skew_settings):
        hot_keys_df = find_hot_keys(right_df, "key")
        joined_df = salted_left_join(
            spark.range(200).toDF("key"), right_df, "key", hot_keys_df
        )
    partition_counts_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert (
        joined_df.count() == 200 * 40
        and partition_counts_df.where("count > 1").count() == 200
    )


def test_materialize_temporarily_forces_skew_join_optimization(spark):
    setting = "spark.sql.adaptive.forceOptimizeSkewedJoin"

    def read_task_setting(batches):
        yield pa.record_batch({"value": [TaskContext.get().getLocalProperty(setting)]})

    with settings_applied(spark, {setting: "false"}):
        task_setting_df = materialize(
            spark.range(0, 1, 1, 1).mapInArrow(read_task_setting, "value string")
        )
        assert (task_setting_df.first().value, spark.conf.get(setting)) == (
            "true",
            "false",
        )


def test_hot_key_is_split_when_lookup_cannot_be_broadcast(spark, skewed):
    skew_settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings_applied(spark, {**NO_BROADCAST, **skew_settings}):
        joined_df = join_skewed(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df)


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_k_per_group(skewed, ["key"], ["id"], 3))
    assert "3, Partial" in plan.partition("Exchange")[2]


def test_salted_cross_join_does_not_require_broadcast(spark):
    audiences_df = spark.createDataFrame([("a",), ("a",), (None,)], "audience string")
    with settings_applied(spark, NO_BROADCAST):
        joined_df = salted_cross_join(spark.range(50), audiences_df)
        assert_same_rows(
            joined_df, [(n, name) for n in range(50) for name in ("a", "a", None)]
        )
        assert "SortMergeJoin" in get_executed_plan(joined_df)
