"""Neighbour lists: rows with the space columns, `id` and `found`.

`found` is a non-empty array, nearest first, of `distance`, `neighbour`, `shared` (the number of
groups that the two have in common) and, if the search limits owners, the neighbour's `owner`. Each
list is a single row, which is many times cheaper to shuffle and sort than a row per neighbour.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    posexplode_outer,
    xxhash64,
)

from gamekin.functions.distances import SearchConfig
from gamekin.functions.selection import select_top_neighbours

# Approximate number of lists per query that are merged together in one step.
FAN_IN = 64


def merge_neighbour_lists(
    lists: DataFrame, search: SearchConfig, space: Sequence[str], per_query: int
) -> DataFrame:
    """Merge each query's partial lists (up to about `per_query`) into its top `k` neighbours."""

    # SQL higher-order functions could do this, but they are interpreted and several times slower.
    @arrow_udf(lists.schema["found"].dataType)
    def select_top_k(candidates: pa.Array) -> pa.Array:
        return select_top_neighbours(candidates, search)

    def merge_by_keys(df: DataFrame, *keys: str) -> DataFrame:
        candidates = flatten(collect_list("found")).alias("found")
        aggregated = df.repartition(*keys).groupBy(*keys).agg(candidates)
        return aggregated.withColumn("found", select_top_k("found"))

    while (per_query := math.ceil(per_query / FAN_IN)) > 1:
        salt = pmod(xxhash64("found"), lit(per_query))
        lists = merge_by_keys(lists.withColumn("piece", salt), "id", "piece", *space)
    return merge_by_keys(lists, "id", *space).select(*space, "id", "found")


def explode_to_pairs(lists: DataFrame) -> DataFrame:
    """Explode each list into one row per neighbour, ranked in `rn`."""
    passthrough_cols = [
        name for name in lists.columns if name not in ("found", "radius")
    ]
    # The outer variant stops Spark from evaluating every list a second time to check if it is empty.
    exploded = lists.select(*passthrough_cols, posexplode_outer("found"))
    return exploded.select(*passthrough_cols, "col.*", (col("pos") + 1).alias("rn"))


def deduplicate_pairs(pairs: DataFrame, space: Sequence[str]) -> DataFrame:
    """Deduplicate pairs that were found in multiple cells."""
    return pairs.groupBy("id", "neighbour", *space).agg(
        F.min("distance").alias("distance"), F.max("shared").alias("shared")
    )
