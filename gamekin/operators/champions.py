"""Approximate k-NN search for sparse vectors using champion lists.

Among the vectors containing a term, those with the lowest norm are nearest to any other containing
it. Each term and each bonus group therefore keeps a list of its lowest-norm vectors, alongside one
global list. A query is scored exactly against the lists of its highest-weighted terms and its
groups. The list length is the smallest that reaches the target recall on a sample of queries, and
grows far more slowly than the number of vectors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    concat,
    desc,
    greatest,
    inline,
    lit,
    percentile,
    size,
    transform,
    xxhash64,
)

from gamekin.functions.distances import SearchConfig
from gamekin.functions.numbers import round_fast, l2_norm
from gamekin.operators.lists import explode_to_pairs, merge_neighbour_lists
from gamekin.operators.neighbours import sample_ground_truth, drop_excess_duplicates
from gamekin.operators.skew import top_k_per_group, add_row_number
from gamekin.operators.tiles import Grid, bulk, with_optional_columns
from gamekin.session import run_concurrently
from gamekin.sources.workspace import materialize

LISTS_PER_QUERY = 16


def search_champion_lists(
    vectors: DataFrame, search: SearchConfig, space: Sequence[str], recall: float
) -> DataFrame:
    """Find `search.k` approximate nearest neighbours per vector, targeting the given `recall`.

    Neighbour lists are as long as those of an exact search, and distances are exact.
    """
    item_keys = ["id", *space]
    cell_keys = ["cell", *space]

    def build_index() -> tuple[DataFrame, DataFrame]:
        postings = materialize(
            _entries(drop_excess_duplicates(vectors, search, space), space)
        )
        ranked_postings = materialize(
            add_row_number(postings, cell_keys, ["length", "id"], "place")
        )
        shared_postings = _entries(vectors, space).join(
            ranked_postings.where(col("place") == 2), cell_keys, "left_semi"
        )
        probes = top_k_per_group(
            shared_postings, item_keys, [desc("weight"), "cell"], LISTS_PER_QUERY
        )
        return ranked_postings, materialize(probes.select(*item_keys, "cell", "bulk"))

    (ranked_postings, probes), (_, ground_truth) = run_concurrently(
        vectors.sparkSession,
        build_index,
        lambda: sample_ground_truth(vectors, vectors, search, space),
    )
    depth = greatest(ceil(percentile("place", recall)), lit(search.k + 1))
    depths = (
        ground_truth.join(probes, item_keys)
        .join(
            ranked_postings.withColumnRenamed("id", "neighbour"),
            ["neighbour", *cell_keys],
        )
        .groupBy(*item_keys, "neighbour")
        .agg(F.min("place").alias("place"))
        .groupBy(*space)
        .agg(depth.alias("depth"))
    )
    champions = ranked_postings.join(materialize(depths), list(space)).where(
        "place <= depth"
    )
    grid = Grid(probes, champions.select(*probes.columns), space)
    lists = grid.search(search, (vectors, vectors))
    return explode_to_pairs(
        merge_neighbour_lists(lists, search, space, LISTS_PER_QUERY * grid.most_slots)
    )


def _entries(vectors: DataFrame, space: Sequence[str]) -> DataFrame:
    """Explode vectors into postings keyed by `cell`: one per term, one per group and one global."""
    group_cells = array_append(
        transform("groups", lambda group: xxhash64(group, lit(1))), 0
    )
    cells = concat(group_cells, "terms").alias("cell")
    group_weights = array_repeat(lit(float("inf")), size(group_cells))
    weights = concat(group_weights, "weights").alias("weight")
    return (
        with_optional_columns(vectors)
        .select(
            "id", *space, bulk(), round_fast(l2_norm()).alias("length"), cells, weights
        )
        .select("id", *space, "bulk", "length", inline(arrays_zip("cell", "weight")))
    )
