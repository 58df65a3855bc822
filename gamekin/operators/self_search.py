"""Exact Euclidean k-NN self-join for many vectors with few terms, using materialized blocks.

1. A vector's *anchor* is its rarest term that occurs in enough vectors to fill half a neighbour
   list. Vectors are hash-partitioned by anchor into blocks of bounded size, so near neighbours
   usually share a block.
2. Each block is searched against itself and the lowest-norm vectors of all blocks, which are close
   to all vectors. This gives each query a neighbour list and a nearly final search radius.
3. Tasks read two materialized blocks at a time and find the few remaining pairs within the radius.

The choice of anchors affects only performance, never the results.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamekin.functions.distances import SearchConfig
from gamekin.functions.term_sweep import find_neighbours_by_sweep
from gamekin.operators.blocks import block_rows_per_vector, packed
from gamekin.operators.lists import merge_neighbour_lists
from gamekin.operators.tiles import (
    TILE_COLUMNS,
    Sizes,
    neighbour_list_schema,
    with_hashes,
)
from gamekin.sources.workspace import materialize

# Target block size in tiles, and the minimum it may shrink to in order to use idle cores.
_MOST_TILES, _FEWEST_TILES = 2.5, 0.25
# Fraction of a block's vectors treated as `short` (low-norm), capped at one block's worth in total.
_SHORT_SHARE = 1 / 32
# Maximum number of anchor terms to collect and broadcast.
_MOST_ANCHORS = 2**20
# Frequent anchors are salted so that each salt bucket takes at most this fraction of a block.
_ANCHOR_SHARE = 1 / 8


def find_all_neighbour_lists(
    vectors: DataFrame, search: SearchConfig, space: Sequence[str]
) -> DataFrame:
    """Return each vector's list of `search.k` nearest neighbours. `vectors` must not be empty."""
    space = list(space)
    blocks, n_blocks = _build_blocks(vectors, search, space)
    list_schema = neighbour_list_schema(vectors, search, space)
    # The first pass emits two row types: neighbour lists, and query blocks with their radii.
    first_pass_schema = StructType.fromDDL(f"{list_schema}, block int, asking binary")
    schema = to_arrow_schema(first_pass_schema)

    def search_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_row_batches(batches):
            queries = _deserialize_table([row["short"][0], row["long"][0]])
            tile = _build_tile(
                queries,
                _deserialize_table([*row["shortest"][0], row["long"][0]]),
                search,
            )
            radii = [queries.select(["id", "radius"])]
            for result in find_neighbours_by_sweep(tile, search, space):
                radii.append(
                    pa.table(result.select(["id", "radius"])).cast(radii[0].schema)
                )
                yield _align_to_schema(result, schema)
            ids, radius = pa.concat_tables(reversed(radii)).columns
            radius = radius.take(pc.index_in(queries["id"], ids))
            queries = queries.set_column(
                queries.column_names.index("radius"), "radius", radius
            )
            yield _align_to_schema(
                row.append_column("asking", pa.array([packed(queries)])), schema
            )

    def search_across_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_row_batches(batches):
            tile = _build_tile(
                _deserialize_table(row["asking"]),
                _deserialize_table(row["long"]),
                search,
            )
            yield from find_neighbours_by_sweep(tile, search, space)

    low_norm = materialize(
        blocks.groupBy(*space).agg(collect_list("short").alias("shortest"))
    )
    # Blocks are small to read but expensive to search, and a scan would give some tasks several.
    partitioned = blocks.repartitionById(blocks.count(), "block")
    # This hint lets tasks read the materialized blocks directly, avoiding a shuffle or broadcast.
    partitioned = partitioned.hint("shuffle_replicate_nl").join(low_norm, space)
    first_pass = materialize(
        partitioned.mapInArrow(search_within_blocks, first_pass_schema)
    )
    query_blocks = first_pass.where(isnotnull("block")).select(
        *space, "block", "asking"
    )
    candidates = blocks.select(*space, col("block").alias("other"), "long")
    pairs = (
        query_blocks.hint("shuffle_replicate_nl")
        .join(candidates, space)
        .where("block != other")
    )
    second_pass = pairs.mapInArrow(search_across_blocks, list_schema)
    lists = (
        first_pass.where(isnull("block"))
        .select(*second_pass.columns)
        .union(second_pass)
    )
    return merge_neighbour_lists(lists, search, space, n_blocks)


def _build_blocks(
    vectors: DataFrame, search: SearchConfig, space: list[str]
) -> tuple[DataFrame, int]:
    """Return each `block`'s `short` and `long` vectors, and the maximum block count per space."""
    spark = vectors.sparkSession
    space_sizes = materialize(
        vectors.groupBy(*space).agg(F.sum(block_rows_per_vector()).alias("load"))
    )
    total_rows = space_sizes.agg(F.sum("load")).first()[0]
    tile_rows = Sizes.of(spark).tile_rows
    rows_per_core = total_rows / spark.sparkContext.defaultParallelism
    block_size = min(
        max(rows_per_core, _FEWEST_TILES * tile_rows), _MOST_TILES * tile_rows
    )
    min_blocks = ceil(col("load") / (_MOST_TILES * tile_rows))
    n_blocks = greatest(F.round(col("load") / block_size), min_blocks).cast("int")
    end = F.sum(n_blocks).over(Window.orderBy(*space))
    layout = materialize(
        space_sizes.select(*space, n_blocks.alias("n_blocks"), end.alias("end"))
    )
    max_blocks, n_tasks = layout.agg(F.max("n_blocks"), F.max("end")).first()

    def serialize_block(rows: pa.Table) -> pa.Table:
        short_fraction = min(_SHORT_SHARE, 1 / rows["n_blocks"][0].as_py())
        splits = np.split(
            _order_by_adjusted_norm(rows, search), [int(short_fraction * len(rows))]
        )
        block_row = rows.select([*space, "block"])[:1]
        rows = rows.select([*space, *TILE_COLUMNS])
        for name, indices in zip(("short", "long"), splits):
            block_row = block_row.append_column(name, [[packed(rows.take(indices))]])
        return block_row

    block = (
        col("end")
        - 1
        - pmod(_blocking_key(vectors, search, block_size), col("n_blocks"))
    )
    rows = with_hashes(vectors.join(layout, space)).withColumns(
        {"block": block.cast("int"), "radius": lit(float(search.radius))}
    )
    template = rows.select(*space, "block").withColumns(
        {"short": lit(b""), "long": lit(b"")}
    )
    blocks = (
        rows.select(*space, "block", "n_blocks", *TILE_COLUMNS)
        .repartitionById(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(serialize_block, template.schema)
    )
    return materialize(blocks, "uncompressed"), max_blocks


def _blocking_key(
    vectors: DataFrame, search: SearchConfig, block_size: float
) -> Column:
    """Build a blocking key from each vector's anchor, salted if the anchor is frequent."""
    counts = vectors.select(explode("terms").alias("term")).groupBy("term").count()
    counts = counts.where(2 * col("count") > search.k).orderBy(desc("count"), "term")
    anchors = counts.limit(_MOST_ANCHORS).toArrow()
    terms, doc_freqs = (anchors[name].to_numpy() for name in ("term", "count"))
    # The last salt count is for vectors without an anchor, which are spread over all blocks.
    n_salts = np.append(
        np.ceil(doc_freqs / (_ANCHOR_SHARE * block_size)), 2**31
    ).astype(np.int64)
    lookup = vectors.sparkSession.sparkContext.broadcast(
        (np.sort(terms), np.argsort(terms), n_salts)
    )

    @arrow_udf("bigint")
    def get_salted_anchor(terms: pa.Array, id_hashes: pa.Array) -> pa.Array:
        (anchor_terms, ranks, n_salts), rarest_rank = lookup.value, np.full(
            len(terms), -1
        )
        positions = (
            pc.index_in(terms.flatten(), pa.array(anchor_terms))
            .fill_null(-1)
            .to_numpy()
        )
        row_idx = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        np.maximum.at(rarest_rank, row_idx, np.append(ranks, -1)[positions])
        return pa.array(rarest_rank << 32 | id_hashes.to_numpy() % n_salts[rarest_rank])

    return xxhash64(get_salted_anchor("terms", xxhash64("id")))


def _order_by_adjusted_norm(rows: pa.Table, search: SearchConfig) -> np.ndarray:
    """Argsort rows by distance to an unrelated vector of median norm, assuming any bonus applies."""
    weights = rows["weights"].combine_chunks()
    row_idx = np.repeat(np.arange(len(rows)), weights.value_lengths().to_numpy())
    sq_norms = np.bincount(row_idx, weights.flatten().to_numpy() ** 2, len(rows))
    has_group = pc.list_value_length(rows["groups"]).to_numpy() > 0
    return np.argsort(
        sq_norms - 2 * search.bonus * np.sqrt(np.median(sq_norms)) * has_group
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _deserialize_table(parts: Iterable[pa.BinaryScalar]) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(part.as_buffer()).read_all() for part in parts
    )


def _build_tile(
    queries: pa.Table, candidates: pa.Table, search: SearchConfig
) -> pa.RecordBatch:
    tables = candidates.sort_by([("id", search.tie_order)]), queries.cast(
        candidates.schema
    )
    is_query = np.repeat([False, True], [len(candidates), len(queries)])
    rows = pa.concat_tables(tables).append_column("is_query", [is_query])
    return rows.combine_chunks().to_batches()[0]


def _align_to_schema(rows: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Select the columns of `schema`, filling missing ones with nulls."""
    nulls = {field.name: pa.nulls(len(rows), field.type) for field in schema}
    return pa.record_batch(nulls | dict(zip(rows.schema.names, rows.columns))).select(
        schema.names
    )
