"""Nearest-neighbour and radius search on vector frames (see `gamekin.operators.tiles`).

Queries meet only candidates of the same space, and never themselves. If every space has a side of
a few tiles, the other side is scanned against it. Larger ones are searched in `blocks`, or in
those of `self_search`. Where even blocks are too many to all meet, a `TermIndex` tells who has to.
Both inputs are read several times and should be materialized.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from gamekin.functions.distances import SearchConfig
from gamekin.functions.numbers import DECIMALS, round_fast
from gamekin.operators.blocks import find_neighbours_in_blocks
from gamekin.operators.lists import (
    explode_to_pairs,
    merge_neighbour_lists,
    deduplicate_pairs,
)
from gamekin.operators.self_search import find_all_neighbour_lists
from gamekin.operators.skew import top_k_per_group, join_skewed
from gamekin.operators.term_index import TermIndex
from gamekin.operators.tiles import (
    KIND_HASH_EXPR,
    Grid,
    Sizes,
    broadcast_search,
    with_optional_columns,
)
from gamekin.sources.workspace import materialize

# Number of queries per space whose exact neighbours are used to calibrate an approximate search.
_CALIBRATION_QUERIES = 512
# A scan shuffles each side once per tile of the other, so one side must have at most this many.
_MAX_FULL_SCAN_TILES = 2
# Block search handles this many times as many rows as a scan before an index is needed.
_BLOCK_SPEEDUP = 64
# Vectors count as having few terms if on average they take up at most this many rows of a tile.
_LIGHT_BULK = 1.1


def find_neighbour_lists(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchConfig,
    space: Sequence[str],
) -> DataFrame:
    """Return a list of the `search.k` nearest candidates for each query that has any.

    With an index, a query is compared first with the candidates that are close to all vectors, then
    with those that share a rare term with it, and finally with the remaining bands that could still
    improve its results. In a self-search, only two of each group of identical vectors are queried.
    """
    scan = Grid.of_spaces(queries, candidates, space)
    sizes = Sizes.of(queries.sparkSession)
    is_small = scan.smaller_bulk <= _MAX_FULL_SCAN_TILES * sizes.tile_rows
    if is_small and scan.smaller_side <= sizes.scan_rows:
        return merge_scan_lists(scan, search, space)
    if scan.smaller_side <= _BLOCK_SPEEDUP * sizes.scan_rows:
        has_few_terms = scan.smaller_bulk <= _LIGHT_BULK * scan.smaller_side
        if queries is candidates and has_few_terms and not search.cosine:
            return find_all_neighbour_lists(queries, search, space)
        return find_neighbours_in_blocks(queries, candidates, search, space)

    index = TermIndex(queries, candidates, search, space, scan.most_slots)
    probe = partial(_search_cells, (queries, candidates), search, space)

    def search_index() -> DataFrame:
        lists = materialize(probe(index.first_band_visits(), index.bands))
        lists = lists.unionByName(
            materialize(probe(index.shard_visits(lists), index.shards))
        )
        lists = lists.unionByName(probe(index.later_band_visits(lists), index.bands))
        return merge_neighbour_lists(lists, search, space, scan.most_slots)

    if (
        queries is not candidates
        or (duplicates := _find_redundant_duplicates(queries, search, space)).isEmpty()
    ):
        return search_index()
    index.leave_out_queries(duplicates)
    lists = materialize(search_index())
    return lists.unionByName(
        materialize(_derive_duplicate_lists(duplicates, lists, search, space))
    )


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchConfig,
    space: Sequence[str],
) -> DataFrame:
    """Like `find_neighbour_lists`, but return one row per `id` and `neighbour`, ranked in `rn`."""
    return explode_to_pairs(find_neighbour_lists(queries, candidates, search, space))


def find_nearest_for_batch(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchConfig,
    space: Sequence[str],
) -> DataFrame:
    """Like `nearest`, for repeated query batches. Small batches are broadcast to the candidates."""
    lists = broadcast_search(queries, candidates, search, space)
    if lists is None:
        return nearest(queries, candidates, search, space)
    batch_size = queries.sparkSession.conf.get(
        "spark.sql.execution.arrow.maxRecordsPerBatch"
    )
    n_batches = candidates.count() // max(int(batch_size), 1) + 1
    return explode_to_pairs(merge_neighbour_lists(lists, search, space, n_batches))


def within_radius(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchConfig,
    space: Sequence[str],
) -> DataFrame:
    """Return a row for every `neighbour` within `search.radius` of an `id`, with no top-k limit."""
    scan = Grid.of_spaces(queries, candidates, space)
    if scan.smaller_side <= Sizes.of(queries.sparkSession).scan_rows:
        return explode_to_pairs(scan.search(search)).drop("rn")

    index = TermIndex(queries, candidates, search, space, scan.most_slots)
    probe = partial(_search_cells, (queries, candidates), search, space)
    lists = (
        probe(index.first_band_visits(), index.bands)
        .unionByName(probe(index.shard_visits(), index.shards))
        .unionByName(probe(index.later_band_visits(), index.bands))
    )
    return deduplicate_pairs(explode_to_pairs(lists), space)


def find_most_similar(
    queries: DataFrame, candidates: DataFrame, k: int, space: Sequence[str]
) -> DataFrame:
    """Return the top `k` candidates by positive cosine `similarity`. Expects unit vectors."""
    search = SearchConfig(k, radius=round(1 - 10.0**-DECIMALS, DECIMALS), cosine=True)
    neighbours = nearest(queries, candidates, search, space)
    return neighbours.withColumn("similarity", round_fast(1 - col("distance")))


def sample_ground_truth(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchConfig,
    space: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return a bounded, deterministic sample of each space's queries and their exact neighbours."""
    sample = top_k_per_group(
        queries, space, [xxhash64("id", lit(1)), "id"], _CALIBRATION_QUERIES
    )
    sample = materialize(sample.drop("rn"))
    lists = merge_scan_lists(Grid.of_spaces(sample, candidates, space), search, space)
    return sample, materialize(explode_to_pairs(lists))


def drop_excess_duplicates(
    candidates: DataFrame, search: SearchConfig, space: Sequence[str]
) -> DataFrame:
    """Keep the first k + 1 identical candidates in tie-break order; the rest are never returned."""
    hashed = with_optional_columns(candidates).select(
        *candidates.columns, expr(KIND_HASH_EXPR)
    )
    return _top_k_per_duplicate_group(hashed, search, space, search.k + 1).select(
        *candidates.columns
    )


def merge_scan_lists(
    scan: Grid, search: SearchConfig, space: Sequence[str]
) -> DataFrame:
    """Merge per-tile results into one list per query, for a grid with a single cell per query."""
    if scan.most_slots == 1:
        return scan.search(search).drop("radius")
    return merge_neighbour_lists(scan.search(search), search, space, scan.most_slots)


def _top_k_per_duplicate_group(
    hashed: DataFrame, search: SearchConfig, space: Sequence[str], k: int
) -> DataFrame:
    tie_order = [desc("id") if search.larger_id_first else asc("id")]
    return top_k_per_group(hashed, ["kind", *space], tie_order, k)


def _find_redundant_duplicates(
    vectors: DataFrame, search: SearchConfig, space: Sequence[str]
) -> DataFrame:
    """Find each `id` that ranks behind two identical vectors in tie-break order.

    Returns two rows per `id`, one with each of those representatives as its `lender`.
    """
    group_keys = ["kind", *space]
    hashed = with_optional_columns(vectors).select("id", *space, expr(KIND_HASH_EXPR))
    representatives = _top_k_per_duplicate_group(hashed, search, space, 2).groupBy(
        *group_keys
    )
    return materialize(
        join_skewed(
            hashed, representatives.agg(collect_list("id").alias("lenders")), group_keys
        )
        .where(~array_contains("lenders", col("id")))
        .select("id", *space, explode("lenders").alias("lender"))
    )


def _derive_duplicate_lists(
    duplicates: DataFrame, lists: DataFrame, search: SearchConfig, space: Sequence[str]
) -> DataFrame:
    """Derive the lists for `_find_redundant_duplicates` rows from their representatives' lists.

    The only neighbour that a representative's list can be missing is the representative itself,
    and the other representative's list contains it.
    """
    joined = join_skewed(
        duplicates, lists.withColumnRenamed("id", "lender"), ["lender", *space]
    )
    non_self = F.filter("found", lambda entry: entry["neighbour"] != col("id"))
    return merge_neighbour_lists(
        joined.withColumn("found", non_self), search, space, per_query=2
    )


def _search_cells(
    vectors: tuple[DataFrame, DataFrame],
    search: SearchConfig,
    space: Sequence[str],
    visits: DataFrame,
    members: DataFrame,
) -> DataFrame:
    return Grid(materialize(visits), members, space).search(search, vectors)
