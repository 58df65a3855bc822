"""Neighbour search over the candidates in a query's cell, split into tiles of bounded size.

A *vector frame* has one or more non-null columns that identify a *space*, such as a channel, and:

| column    | meaning                                                             |
| --------- | ------------------------------------------------------------------- |
| `id`      | unique within the space; any orderable type                         |
| `terms`   | `array<bigint>`: the sparse vector's indices, ascending             |
| `weights` | `array<double>`: their values                                       |
| `groups`  | optional `array<bigint>`: the distinct groups that earn the bonus   |
| `owner`   | optional string: the key for the `SearchConfig.per_owner` limit     |

Cells may be arbitrarily skewed. A cell's candidates are hashed into *slots* and its queries into
*lanes*; a tile pairs one lane with one slot, and yields one neighbour list per query (see `lists`).
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from gamekin.functions.distances import SearchConfig
from gamekin.functions.tile_search import find_tile_neighbours
from gamekin.session import task_count

log = logging.getLogger(__name__)

# A hash shared by candidates that are identical apart from their id.
KIND_HASH_EXPR = "xxhash64(terms, weights, groups, owner) AS kind"

# Cell sizes are aggregated into this many hash bins, which bounds what is collected and broadcast.
_NUM_BINS = 2**18
# Small tiles are packed into tasks of about this many rows.
_ROWS_PER_TASK = 40_000
_MAX_TASKS = 100_000
# A vector with more terms than this counts as more than one tile row.
_TERMS_PER_ROW = 64
# To use idle cores, lanes may shrink to this fraction of a tile.
_MIN_LANE_WIDTH = 1 / 40

_LAYOUT_COLUMNS = ["bin", "lanes", "slots", "tasks_end"]
TILE_COLUMNS = ["id", "terms", "weights", "groups", "owner", "digest", "kind", "radius"]


@dataclass(frozen=True)
class Sizes:
    """Size limits for tuning a search. They never change an exact result.

    Attributes:
        tile_rows: Approximate maximum number of queries, and of candidates, per tile.
        scan_rows: Up to this many queries or candidates per space, a full scan is cheaper than
            an index.
    """

    tile_rows: int = 40_000
    scan_rows: int = 320_000

    @classmethod
    def of(cls, spark: SparkSession) -> "Sizes":
        """Read the limits from the `spark.gamekin.search` config, falling back to the defaults."""

        def get_int_conf(name: str, default: int) -> int:
            return int(spark.conf.get(f"spark.gamekin.search.{name}", str(default)))

        return cls(
            get_int_conf("tileRows", cls.tile_rows),
            get_int_conf("scanRows", cls.scan_rows),
        )


def bulk() -> Column:
    """Return a vector's size in tile rows."""
    return greatest(size("terms") / _TERMS_PER_ROW, lit(1.0)).alias("bulk")


def empty_groups() -> Column:
    """Return an empty `groups` array, for a vector that earns no bonus."""
    return array().cast("array<bigint>")


def with_optional_columns(vectors: DataFrame) -> DataFrame:
    """Add an empty `groups` and a null `owner` column to a vector frame if they are missing."""
    defaults = {"groups": empty_groups(), "owner": lit(None).cast("string")}
    existing = vectors.columns
    return vectors.withColumns(
        {name: defaults[name] for name in defaults if name not in existing}
    )


class Grid:
    """Partitions cells into tiles, based on a single aggregation of their sizes.

    `probes` and `members` hold the space, `id`, `cell` and `bulk` of queries and candidates, and
    are read twice. A probe may have its own `radius` and `groups`.

    Attributes:
        n_pairs: Upper bound on the pairs in the tiles, most of which are then pruned.
        most_slots: The maximum number of tiles that one probe is replicated to.
        smaller_side: Every cell has at most this many queries or at most this many candidates.
        smaller_bulk: The same bound, measured in tile rows.
    """

    def __init__(self, probes: DataFrame, members: DataFrame, space: Sequence[str]):
        spark = probes.sparkSession
        self._space = list(space)
        cell_bin = pmod(xxhash64(*space, "cell"), lit(_NUM_BINS))
        probes, members = (df.withColumn("bin", cell_bin) for df in (probes, members))
        bin_stats = (
            probes.select(
                "bin", F.col("bulk").alias("visiting"), lit(None).alias("held")
            )
            .union(members.select("bin", lit(None), "bulk"))
            .groupBy("bin")
            .agg(
                F.sum("visiting").alias("visiting"),
                F.sum("held").alias("held"),
                least(count("visiting"), count("held")).alias("smaller_side"),
                (count("visiting").cast("double") * count("held")).alias("n_pairs"),
            )
            .where(F.col("smaller_side") > 0)
            .toArrow()
        )
        bins, query_rows, candidate_rows, smaller_side, n_pairs = (
            col.to_numpy() for col in bin_stats.columns
        )
        self.n_pairs = int(n_pairs.sum())

        tile_rows = Sizes.of(spark).tile_rows
        cores = spark.sparkContext.defaultParallelism
        slots = np.ceil(candidate_rows / tile_rows).astype(int)
        lane_rows = max(query_rows @ slots / cores, _MIN_LANE_WIDTH * tile_rows)
        lanes = np.maximum(
            np.ceil(query_rows / tile_rows), np.rint(query_rows / lane_rows)
        ).astype(int)
        tiles = lanes * slots
        shuffle_rows = query_rows @ slots + candidate_rows @ lanes
        self.most_slots = int(slots.max(initial=1))
        self.smaller_side = int(smaller_side.max(initial=0))
        self.smaller_bulk = float(np.minimum(query_rows, candidate_rows).max(initial=0))
        self._n_tasks = (
            int(min(tiles.sum(), max(cores, shuffle_rows / _ROWS_PER_TASK), _MAX_TASKS))
            or 1
        )

        layout = pa.table([bins, lanes, slots, tiles.cumsum()], _LAYOUT_COLUMNS)
        layout = broadcast(spark.createDataFrame(layout))
        self._visits = probes.join(layout, "bin")
        self._members = members.join(layout, "bin")

    @classmethod
    def of_spaces(
        cls, queries: DataFrame, candidates: DataFrame, space: Sequence[str]
    ) -> "Grid":
        """Build a grid from two vector frames, with a single cell per space."""
        columns = ["*", lit(0).alias("cell"), bulk()]
        return cls(queries.select(*columns), candidates.select(*columns), space)

    def search(
        self, config: SearchConfig, vectors: tuple[DataFrame, DataFrame] | None = None
    ) -> DataFrame:
        """Return one neighbour list per query and tile, with the `radius` for any further search.

        Unless probes and members already include their vectors, the query and candidate `vectors`
        are joined here, so vectors in unprobed cells never reach a search task.
        """
        log.debug("%d pairs meet in %d tasks", self.n_pairs, self._n_tasks)
        probes = self._visits
        members = self._members
        space = self._space
        if vectors:
            probes, members = map(self._with_vectors, (probes, members), vectors)
        if "radius" not in probes.columns:
            probes = probes.withColumn("radius", lit(float(config.radius)))
        members = members.withColumn("radius", lit(0.0))
        rows = self._placed(probes, is_query=True).union(
            self._placed(members, is_query=False)
        )

        def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from find_tile_neighbours(
                pa.Table.from_batches(batches), config, space
            )

        # Assign tiles round-robin: hash partitioning would give some cores two and others none.
        tiles = rows.repartitionById(self._n_tasks, "task").groupBy(
            "tile", "task", *space
        )
        return tiles.applyInArrow(
            search_tile, neighbour_list_schema(rows, config, space)
        )

    def _with_vectors(self, df: DataFrame, vectors: DataFrame) -> DataFrame:
        item_key = ["id", *self._space]
        vectors = vectors.drop(*set(df.columns) - set(item_key))
        # The join fans out, so its partitions must not be coalesced based on input size.
        return df.join(
            vectors.repartition(task_count(df.sparkSession), *item_key), item_key
        )

    def _placed(self, df: DataFrame, is_query: bool) -> DataFrame:
        """Replicate each query or candidate to one row per tile that it belongs to."""
        hash_axis, replica_axis = ("lane", "slot") if is_query else ("slot", "lane")
        tile_index = "lane * slots + slot"
        task_offset = (
            f"pmod({tile_index} + hash(cell, {', '.join(self._space)}), lanes * slots)"
        )
        return (
            with_hashes(df)
            .selectExpr(
                "*",
                f"pmod(xxhash64(id), {hash_axis}s) AS {hash_axis}",
                f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}",
            )
            .selectExpr(
                f"xxhash64(cell, {tile_index}) AS tile",
                f"int((tasks_end - {task_offset}) % {self._n_tasks}) AS task",
                f"{is_query} AS is_query",
                *self._space,
                *TILE_COLUMNS,
            )
        )


def broadcast_search(
    queries: DataFrame,
    candidates: DataFrame,
    config: SearchConfig,
    space: Sequence[str],
) -> DataFrame | None:
    """Return one neighbour list per query and candidate batch, without shuffling the candidates.

    The queries are broadcast instead. Returns None if they do not fit in one tile.
    """
    spark = queries.sparkSession
    if queries.agg(zeroifnull(F.sum(bulk()))).first()[0] > Sizes.of(spark).tile_rows:
        return None

    def to_tile_rows(df: DataFrame, is_query: bool) -> DataFrame:
        marker_cols = xxhash64(*space).alias("tile"), lit(is_query).alias("is_query")
        rows = with_hashes(df).withColumn("radius", lit(float(config.radius)))
        return rows.select(*marker_cols, *space, *TILE_COLUMNS)

    queries_bc = spark.sparkContext.broadcast(
        to_tile_rows(queries, is_query=True).toArrow()
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            combined = pa.concat_tables(
                [pa.table(batch), queries_bc.value.cast(batch.schema)]
            )
            for tile in queries_bc.value["tile"].unique():
                yield from find_tile_neighbours(
                    combined.filter(pc.equal(combined["tile"], tile)), config, space
                )

    candidate_rows = to_tile_rows(candidates, is_query=False)
    return candidate_rows.mapInArrow(
        search_batches, neighbour_list_schema(candidate_rows, config, space)
    )


def with_hashes(vectors: DataFrame) -> DataFrame:
    digest = "xxhash64(terms, weights) AS digest"
    return with_optional_columns(vectors).selectExpr("*", digest, KIND_HASH_EXPR)


def neighbour_list_schema(
    vectors: DataFrame, config: SearchConfig, space: Sequence[str]
) -> str:
    types = dict(vectors.dtypes)
    entry_fields = f"distance: double, neighbour: {types['id']}, shared: int"
    entry_fields += ", owner: string" if config.per_owner else ""
    key_fields = (f"{name} {types[name]}" for name in [*space, "id"])
    return ", ".join(
        [*key_fields, "radius double", f"found array<struct<{entry_fields}>>"]
    )
