"""Joins and window functions that stay balanced when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from gamekin.session import task_count
from gamekin.sources.workspace import materialize

# Row count above which a window group is considered hot and is range-partitioned.
HOT_GROUP_SETTING = "spark.gamekin.hotGroupRows"
HOT_GROUP_ROWS = 500_000

# With more hot groups than this, all groups are range-partitioned instead of only the hot ones.
_MAX_HOT_GROUPS = 100
# Cost of a row that fans out in a join, relative to a row of a window group.
_FAN_OUT_COST = 100
_MAX_FILES_TO_REPARTITION = 16


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` only if it is read from so few files that cores would be left idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_files = 0 < len(df.inputFiles()) < min(n_cores, _MAX_FILES_TO_REPARTITION)
    return df.repartition(n_cores, *keys) if has_few_files else df


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` that was aggregated by the join keys.

    Adaptive query execution (AQE) broadcasts the lookup if it is small and otherwise splits the
    skewed partitions of `df`. It only splits a join that reads directly from two shuffles, so the
    lookup must not retain the partitioning of its aggregation.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that have too many rows to join in a single task."""
    counts = df.where(col(key).isNotNull()).groupBy(key).count()
    hot_keys = counts.where(col("count") * _FAN_OUT_COST > _get_hot_group_threshold(df))
    return materialize(hot_keys.select(key))


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Left join on `key`, salting the `hot_keys` to spread their `right` rows over all tasks.

    AQE cannot help here: it never splits the right side of a left join.
    """
    if hot_keys.isEmpty():
        return left.join(right, key, "left")

    def filter_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(hot_keys.toDF(key), key, how)

    salted, replicated = _add_salt(
        filter_keys(right, "left_semi"), filter_keys(left, "left_semi")
    )
    replicated = replicated.repartition(task_count(left.sparkSession), key, "_salt")
    hot_df = replicated.join(salted.hint("merge"), [key, "_salt"]).drop("_salt")
    regular_df = filter_keys(left, "left_anti").join(
        filter_keys(right, "left_anti"), key, "left"
    )
    return regular_df.unionByName(hot_df)


def salted_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join `left` with `right`, replicating `right` once per salt.

    The join key is a salt, so the work is spread over all tasks even if `right` is too large for
    Spark to broadcast.
    """
    salted, replicated = _add_salt(left, right)
    return salted.join(replicated, "_salt").drop("_salt")


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    output_col: str,
    size_bounds: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`, the running total of `value` in each group, including the current row.

    Regular groups use a plain window, and hot groups are range-partitioned. Null is treated like
    any other key. `df` is read more than once, so it should be cheap to compute. If it is not,
    `size_bounds` can avoid counting it: rows of the `keys` and a `load` that sums to at least each
    group's size.
    """
    key_hash = xxhash64(*keys)
    threshold = _get_hot_group_threshold(df)

    def find_hot_groups(source: DataFrame, row_weight: Column) -> list[Row]:
        sizes = source.groupBy(key_hash).agg(F.sum(row_weight).alias("size"))
        return sizes.where(col("size") > threshold).take(_MAX_HOT_GROUPS + 1)

    if (
        size_bounds is None
        or len(hot_groups := find_hot_groups(size_bounds, col("load")))
        > _MAX_HOT_GROUPS
    ):
        hot_groups = find_hot_groups(df, lit(1))
    if len(hot_groups) > _MAX_HOT_GROUPS:
        return _range_partitioned_running_total(df, keys, order, value, output_col)
    total = F.sum(value).over(_cumulative_window(df, keys, order))
    if not hot_groups:
        return df.withColumn(output_col, total)
    is_hot = key_hash.isin([group[0] for group in hot_groups])
    hot_df = _range_partitioned_running_total(
        df.where(is_hot), keys, order, value, output_col
    )
    return df.where(~is_hot).withColumn(output_col, total).unionByName(hot_df)


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    output_col: str,
    size_bounds: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`, the 1-based row number in each group, however large the group is."""
    return add_running_total(df, keys, order, lit(1), output_col, size_bounds)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    output_col: str = "rn",
) -> DataFrame:
    """Keep each group's first `k` rows, numbered in `output_col`.

    Spark applies the limit in every task before the shuffle, so hot groups do not cause skew.
    """
    row_number = F.row_number().over(_cumulative_window(df, keys, order))
    return df.withColumn(output_col, row_number).where(col(output_col) <= k)


def _get_hot_group_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))


def _add_salt(large_df: DataFrame, small_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign a `_salt` to each row of `large_df`, and replicate `small_df` once per salt."""
    n_salts = task_count(large_df.sparkSession)
    return (
        large_df.withColumn("_salt", pmod(F.hash(*large_df.columns), lit(n_salts))),
        small_df.withColumn("_salt", explode(sequence(lit(0), lit(n_salts - 1)))),
    )


def _cumulative_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    # The first sort key is far cheaper to compare than the others, so put bigint IDs first.
    dtypes = dict(df.dtypes)
    window = Window.partitionBy(*sorted(keys, key=lambda key: dtypes[key] != "bigint"))
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def _range_partitioned_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Compute running totals per range partition, offset by the group's total in earlier ones."""
    # Range bounds are sampled, so materialize the result for both readers to see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(task_count(df.sparkSession), *keys, *order).withColumns(
            {"_group": struct(*keys), "_slice": spark_partition_id()}
        )
    )
    cumulative_total = F.sum("_total").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    # Only a partition's first group can have started earlier, so there is at most one offset each.
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.sum(value).alias("_total"))
        .select("_group", "_slice", (cumulative_total - col("_total")).alias("_start"))
        .where(col("_start") != 0)
    )
    total = F.sum(value).over(
        _cumulative_window(partitioned, [*keys, "_slice"], order)
    ) + zeroifnull("_start")
    with_offsets = partitioned.join(broadcast(offsets), ["_group", "_slice"], "left")
    return with_offsets.withColumn(output_col, total).drop("_group", "_slice", "_start")
