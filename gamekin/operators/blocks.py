"""Exact k-NN search for large sets of sparse vectors, shuffling each a fixed number of times.

1. Similar vectors are clustered into the same `cell`. Each query searches its own cell and the
   low-norm candidates, which are close to every vector, to get a near-final search radius.
2. Each side is stored in blocks of bounded size, ordered by cell. Tasks read two blocks at a time
   and prefilter them for the few remaining pairs within the radius (`gamekin.functions.sieve`).

Cell assignment affects only performance, never the results.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gamekin.functions.distances import SearchConfig
from gamekin.functions.numbers import l2_norm
from gamekin.functions.sieve import find_prefiltered_neighbours
from gamekin.operators.lists import merge_neighbour_lists
from gamekin.operators.skew import top_k_per_group, add_running_total
from gamekin.operators.tiles import (
    TILE_COLUMNS,
    Grid,
    Sizes,
    bulk,
    neighbour_list_schema,
    with_hashes,
    with_optional_columns,
)
from gamekin.session import run_concurrently
from gamekin.sources.workspace import materialize

# Target number of candidates per cell, as a fraction of the tile size.
_CELL_FRACTION = 1 / 10
# Cell centroids are fitted on a sample, with terms hashed into `_DIMENSIONS` dimensions. With
# fewer, frequent terms collide with discriminative ones, and cells mix unrelated vectors.
_MOST_CELLS = 2048
_SAMPLED_PER_CELL = 32
_DIMENSIONS = 1024
_STEPS = 6
# Number of rows densified at a time.
_CHUNK_SIZE = 512
# Block size in tiles, and terms per row. A vector with more terms counts as multiple rows.
_TILES_PER_BLOCK, _TERMS_PER_ROW = 2, 32
# Id of the global group of all vectors, and its hash bucket count for selecting low-norm vectors.
_EVERYONE, _LOTS = 0, 8


def find_neighbours_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchConfig,
    space: Sequence[str],
) -> DataFrame:
    """Return a list of the `search.k` nearest candidates per query. Neither side may be empty."""
    spark, space, item_keys = queries.sparkSession, list(space), ["id", *space]
    cell = _nearest_centroid(_centres(candidates, space)).alias("cell")

    def assign_cells(vectors: DataFrame) -> DataFrame:
        columns = [*item_keys, "terms", "weights", "groups", "owner"]
        return materialize(
            with_optional_columns(vectors).select(*columns, bulk(), cell)
        )

    members = assign_cells(candidates)
    probes = members if queries is candidates else assign_cells(queries)
    low_norm = materialize(_select_low_norm_candidates(members, search, space))
    initial_grid = Grid(
        probes,
        members.unionByName(
            _replicate_low_norm_candidates(probes, members, low_norm, space)
        ),
        space,
    )
    initial_lists = materialize(initial_grid.search(search))

    radii = initial_lists.groupBy(*item_keys).agg(F.min("radius").alias("radius"))
    query_side = probes.join(radii, item_keys, "left").fillna(
        {"radius": float(search.radius)}
    )
    global_low_norm = low_norm.where(col("group") == _EVERYONE)
    candidate_side = members.join(global_low_norm, item_keys, "left_anti").withColumn(
        "radius", lit(0.0)
    )
    (query_side, _), (candidate_side, n_blocks) = run_concurrently(
        spark,
        lambda: _build_blocks(query_side, search, space, is_query=True),
        lambda: _build_blocks(candidate_side, search, space, is_query=False),
    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["held"], batch["asking"]):
                tables = (
                    pa.ipc.open_stream(block.as_buffer()).read_all() for block in pair
                )
                (rows,) = pa.concat_tables(tables).combine_chunks().to_batches()
                yield from find_prefiltered_neighbours(rows, search, space)

    # This hint makes tasks read the stored blocks directly, avoiding a shuffle or broadcast.
    pairs = query_side.toDF(*space, "asking").hint("shuffle_replicate_nl")
    pairs = pairs.join(candidate_side.toDF(*space, "held"), space)
    extra_lists = pairs.mapInArrow(
        search_blocks, neighbour_list_schema(members, search, space)
    )
    return merge_neighbour_lists(
        initial_lists.unionByName(extra_lists),
        search,
        space,
        initial_grid.most_slots + n_blocks,
    )


def block_rows_per_vector() -> Column:
    """Return the number of block rows a vector counts as."""
    return greatest(size("terms") / _TERMS_PER_ROW, lit(1.0))


def packed(table: pa.Table) -> bytes:
    """Serialize a table to a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _quantize_directions(terms: pa.ListArray, weights: pa.ListArray) -> np.ndarray:
    """Project sparse vectors to dense int8 rows, approximately preserving angles."""
    points = np.empty((len(terms), _DIMENSIONS), np.int8)
    for start in range(0, len(terms), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        points[chunk] = np.rint(
            127 * _normalize_rows(_hash_features(terms[chunk], weights[chunk]))
        )
    return points


def _hash_features(terms: pa.ListArray, weights: pa.ListArray) -> np.ndarray:
    hashes = terms.flatten().to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes >> 40).astype(np.int64)
    rows = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
    signed = weights.flatten().to_numpy() * (1 - 2 * (hashes >> 23))
    sums = np.bincount(
        rows * _DIMENSIONS + hashes % _DIMENSIONS, signed, len(terms) * _DIMENSIONS
    )
    return sums.reshape(-1, _DIMENSIONS)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.vecdot(rows, rows))[:, None]
    return (rows / np.where(norms > 0, norms, 1)).astype(np.float32)


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _CHUNK_SIZE + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _centres(vectors: DataFrame, space: Sequence[str]) -> np.ndarray:
    """Fit centroids for all spaces with spherical k-means on up to about 65,536 rows of 1 KB."""
    sizes = vectors.groupBy(*space).count()
    max_rows, n_rows = sizes.agg(F.max("count"), F.sum("count")).first()
    cell_rows = _CELL_FRACTION * Sizes.of(vectors.sparkSession).tile_rows
    n_cells = min(math.ceil(max_rows / max(cell_rows, _SAMPLED_PER_CELL)), _MOST_CELLS)
    n_sampled = min(
        max(n_cells * _SAMPLED_PER_CELL, n_rows // 32), _MOST_CELLS * _SAMPLED_PER_CELL
    )

    @arrow_udf("binary")
    def encode_direction(terms: pa.Array, weights: pa.Array) -> pa.Array:
        return pa.array(
            map(np.ndarray.tobytes, _quantize_directions(terms, weights)), pa.binary()
        )

    sample_hash = xxhash64("id", *space)
    sample = vectors.where(sample_hash / 2.0**64 + 0.5 <= n_sampled / n_rows)
    sample = (
        sample.select(sample_hash, encode_direction("terms", "weights"))
        .toDF("draw", "point")
        .toArrow()
    )
    points = np.frombuffer(
        b"".join(sample.sort_by("draw")["point"].to_pylist()), np.int8
    )
    points = (
        points.reshape(-1, _DIMENSIONS) if len(points) else np.zeros((1, _DIMENSIONS))
    )
    centroids = _normalize_rows(points[:n_cells].astype(float))
    for _ in range(_STEPS):
        cells = _assign_to_centroids(points, centroids)
        sums = [points[cells == cell].sum(axis=0) for cell in range(len(centroids))]
        centroids = _normalize_rows(centroids + sums)
    return _order_by_proximity(centroids)


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids greedily by nearest neighbour, so that similar cells share a block."""
    similarity, order = centroids @ centroids.T, [0]
    while len(order) < len(centroids):
        similarity[:, order[-1]] = -np.inf
        order.append(similarity[order[-1]].argmax())
    return centroids[order]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @arrow_udf("bigint")
    def assign_cell(terms: pa.Array, weights: pa.Array) -> pa.Array:
        return pa.array(
            _assign_to_centroids(_quantize_directions(terms, weights), centroids)
        )

    return assign_cell("terms", "weights")


def _explode_groups() -> Column:
    group_hashes = transform("groups", lambda group: xxhash64(group).bitwiseOR(1))
    return explode(array_append(group_hashes, _EVERYONE)).alias("group")


def _select_low_norm_candidates(
    members: DataFrame, search: SearchConfig, space: Sequence[str]
) -> DataFrame:
    """Select low-norm candidate ids: a cell's worth globally, and one bucket per bonus `group`."""
    order_by = ["length", "id"]
    bucket_keys = ["group", "lot", *space]
    bucket_rows = int(_CELL_FRACTION * Sizes.of(members.sparkSession).tile_rows / _LOTS)
    if search.cosine:
        # No unit vector is close to all others, so these only fill neighbour lists in small cells.
        bucket_rows = 0
    df = members.withColumn("length", l2_norm())
    df = df.select("id", *space, "owner", "length", _explode_groups())
    if not search.bonus:
        df = df.where(col("group") == _EVERYONE)
    n_buckets = when(col("group") == _EVERYONE, _LOTS).otherwise(1)
    df = df.withColumn("lot", pmod(F.hash("id"), n_buckets))
    if search.per_owner:
        df = top_k_per_group(df, [*bucket_keys, "owner"], order_by, search.per_owner)
    return top_k_per_group(
        df, bucket_keys, order_by, max(search.k + 1, bucket_rows)
    ).select("id", "group", *space)


def _replicate_low_norm_candidates(
    probes: DataFrame, members: DataFrame, low_norm: DataFrame, space: Sequence[str]
) -> DataFrame:
    """Replicate the `low_norm` candidates to all other cells that have a query in their group."""
    target_cells = probes.select(
        *space, col("cell").alias("host"), _explode_groups()
    ).distinct()
    assignments = (
        target_cells.join(low_norm, ["group", *space])
        .select("id", *space, "host")
        .distinct()
    )
    replicas = members.join(materialize(assignments), ["id", *space]).where(
        "cell != host"
    )
    return materialize(replicas.drop("cell").withColumnRenamed("host", "cell"))


def _build_blocks(
    vectors: DataFrame, search: SearchConfig, space: Sequence[str], is_query: bool
) -> tuple[DataFrame, int]:
    """Return each block's space and serialized vectors, and the maximum block count per space."""
    spark = vectors.sparkSession
    cell_keys = [*space, "cell"]
    cell_rows = ceil(F.sum(block_rows_per_vector()))
    cell_sizes = materialize(vectors.groupBy(*cell_keys).agg(cell_rows.alias("load")))
    cell_ends = materialize(
        add_running_total(cell_sizes, space, ["cell"], col("load"), "end")
    )
    max_rows, total_rows = cell_ends.agg(
        *(zeroifnull(n) for n in (F.max("end"), F.sum("load")))
    ).first()
    block_size = _TILES_PER_BLOCK * Sizes.of(spark).tile_rows
    if is_query:
        block_size = min(
            block_size,
            max(
                total_rows // spark.sparkContext.defaultParallelism, block_size // 4, 1
            ),
        )

    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.drop_columns("block").sort_by([("id", search.tie_order)])
        return table.select(space)[:1].append_column("packed", [[packed(table)]])

    # Spread each cell evenly over its offset range in the blocks, regardless of its size.
    offset = col("end") - 1 - pmod(xxhash64("id"), col("load"))
    # Start each space at its own block id, so that small spaces go to different tasks.
    block_id = (floor(offset / block_size) + pmod(F.hash(*space), lit(2**20))).cast(
        "int"
    )
    tag_columns = lit(is_query).alias("is_query"), block_id.alias("block")
    blocks = (
        with_hashes(vectors.join(cell_ends, cell_keys))
        .select(*cell_keys, *TILE_COLUMNS, *tag_columns)
        .repartitionById(total_rows // block_size + 1, "block")
        .groupBy(*space, "block")
        .applyInArrow(
            serialize_block, vectors.select(*space, lit(b"").alias("packed")).schema
        )
    )
    return materialize(blocks, "uncompressed"), math.ceil(max_rows / block_size)
