"""Exact distances between vectors in long format: rows of space, `id`, `term` and `weight`.

All sums use map-side partial aggregation, and no vector is ever collected into a single row. This
suits a side with few vectors, one of which may contain most of the vocabulary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from gamekin.sources.workspace import materialize_all


def compute_distances_by_term_join(
    weights: DataFrame, queries: DataFrame, candidates: DataFrame, space: Sequence[str]
) -> DataFrame:
    """Compute the Euclidean `distance` from a few queries to every other candidate in their space.

    `queries` and `candidates` have one row per space and `id`, and these rows are returned as the
    structs `query` and `candidate`. An id without `weights` is treated as the zero vector.
    """
    item_key = ["id", *space]
    query_weight = col("own")
    weight = col("weight")
    weights = weights.where(weight != 0).select(*item_key, "term", "weight")
    totals, query_weights = materialize_all(
        weights.groupBy(*item_key).agg(_aggregate_weight_stats(weight).alias("whole")),
        weights.join(queries, item_key, "left_semi").toDF(
            "asked", *space, "term", "own"
        ),
    )
    overlaps = (
        weights.join(query_weights, ["term", *space])
        .groupBy("asked", *item_key)
        .agg(
            F.sum((query_weight - weight) * (query_weight - weight)).alias("apart"),
            _aggregate_weight_stats(query_weight).alias("query_part"),
            _aggregate_weight_stats(weight).alias("candidate_part"),
        )
    )

    def pack_with_totals(df: DataFrame, side: str) -> DataFrame:
        packed = df.select(*item_key, struct("*").alias(side)).join(
            totals, item_key, "left"
        )
        return packed.withColumnRenamed("whole", f"{side}_whole")

    squared_distance = (
        zeroifnull("apart")
        + _unshared_squared_norm("query")
        + _unshared_squared_norm("candidate")
    )
    return (
        pack_with_totals(candidates, "candidate")
        .join(
            pack_with_totals(queries, "query").withColumnRenamed("id", "asked"),
            list(space),
        )
        .where(col("id") != col("asked"))
        .join(overlaps, ["asked", *item_key], "left")
        .select(*space, "query", "candidate", sqrt(squared_distance).alias("distance"))
    )


def _aggregate_weight_stats(weight: Column) -> Column:
    return struct(count("*").alias("n_terms"), F.sum(weight * weight).alias("square"))


def _unshared_squared_norm(side: str) -> Column:
    """Sum the squared weights of the terms unique to this side; exactly 0 if there are none."""
    total = col(f"{side}_whole")
    shared = col(f"{side}_part")
    n_terms, squared_norm = (
        total[name] - zeroifnull(shared[name]) for name in ("n_terms", "square")
    )
    return greatest(when(n_terms > 0, squared_norm), lit(0.0))
