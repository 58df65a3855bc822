"""k-NN search over k-means cells (an IVF index) for dense vectors, which share the same `terms`.

The approximate search indexes each vector in its nearest few cells, and each query probes its own
nearest cells. The number of probes needed depends on how clustered the data is, so it is calibrated
on a sample of queries. The exact search prunes cells using the triangle inequality.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    get,
    lit,
    percentile,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gamekin.functions.distances import SearchConfig
from gamekin.operators.lists import explode_to_pairs, merge_neighbour_lists
from gamekin.operators.neighbours import (
    sample_ground_truth,
    merge_scan_lists,
    drop_excess_duplicates,
)
from gamekin.operators.tiles import Grid, Sizes, bulk, with_optional_columns
from gamekin.sources.workspace import materialize

# Upper bound on the number of centroids collected to the driver and broadcast.
_MAX_CELLS = 16_384
_KMEANS_STEPS = 3
_CELLS_PER_VECTOR = 2
_INITIAL_PROBES = 3
_BATCH_SIZE = 512


class CellIndex:
    """A k-means index with about 2 * sqrt(n) centroids for n `vectors`."""

    def __init__(self, vectors: DataFrame):
        n_cells = min(2 * math.isqrt(vectors.count()), _MAX_CELLS)
        seeds = vectors.orderBy(xxhash64("id"), "id").limit(n_cells).select("weights")
        self._context = vectors.sparkSession.sparkContext
        self._share(seeds.toArrow())
        for _ in range(_KMEANS_STEPS):
            assignments = self.closest(vectors.select("weights"), 1)
            components = assignments.select("cell", posexplode("weights"))
            means = components.groupBy("cell", "pos").agg(avg("col").alias("mean"))
            centroid = sort_array(collect_list(struct("pos", "mean")))["mean"].alias(
                "weights"
            )
            self._share(means.groupBy("cell").agg(centroid).toArrow().sort_by("cell"))

    def __len__(self) -> int:
        return len(self._centres.value)

    def closest(self, vectors: DataFrame, n_cells: int) -> DataFrame:
        """Pair each vector with its `n_cells` nearest cells."""
        kth = min(n_cells, len(self)) - 1
        return self.visits(
            vectors, lambda distances, batch: np.partition(distances, kth)[:, [kth]]
        )

    def placed(
        self, vectors: DataFrame, n_cells: int, space: Sequence[str]
    ) -> DataFrame:
        """Materialize the `closest` cell assignments in the format `Grid` expects."""
        projected = vectors.select("id", *space, bulk(), "weights")
        return materialize(self.closest(projected, n_cells).drop("weights"))

    def visits(
        self,
        vectors: DataFrame,
        cutoff_fn: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Pair each vector with every `cell` within the distance returned by `cutoff_fn`.

        `gap` is the distance to the cell's centroid, and `visit` is its 1-based rank by distance.
        """
        centroids = self._centres

        def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            centroid_sq_norms = (centroids.value**2).sum(axis=1)
            for batch in batches:
                for start in range(0, len(batch), _BATCH_SIZE):
                    chunk = batch.slice(start, _BATCH_SIZE)
                    points = (
                        chunk["weights"].flatten().to_numpy().reshape(len(chunk), -1)
                    )
                    sq_norms = (points**2).sum(axis=1, keepdims=True)
                    distances = np.sqrt(
                        np.maximum(
                            sq_norms
                            + centroid_sq_norms
                            - 2 * points @ centroids.value.T,
                            0,
                        )
                    )
                    row, cell = np.nonzero(distances <= cutoff_fn(distances, chunk))
                    matches = pa.StructArray.from_arrays(
                        [distances[row, cell], cell], ["gap", "cell"]
                    )
                    offsets = np.searchsorted(row, np.arange(len(chunk) + 1))
                    yield chunk.append_column(
                        "cells", pa.ListArray.from_arrays(offsets, matches)
                    )

        placeholder = lit(None).cast("array<struct<gap: double, cell: bigint>>")
        with_cells = vectors.mapInArrow(
            find_cells, vectors.withColumn("cells", placeholder).schema
        )
        ranked = with_cells.select(*vectors.columns, posexplode(sort_array("cells")))
        return ranked.select(*vectors.columns, "col.*", (col("pos") + 1).alias("visit"))

    def _share(self, centroids: pa.Table) -> None:
        # Rounding to float32 hides differences in summation order, so reruns are reproducible.
        rounded = np.array(centroids["weights"].to_pylist(), np.float32)
        self._centres = self._context.broadcast(rounded.astype(np.float64))


def find_approx_neighbours_in_cells(
    vectors: DataFrame, k: int, space: Sequence[str], recall: float = 0.9
) -> DataFrame:
    """Find `k` approximate nearest neighbours per vector, targeting the given `recall`.

    Neighbour lists are always complete, and distances are exact.
    """
    search = SearchConfig(k)
    item_keys = ["id", *space]
    candidates = materialize(drop_excess_duplicates(vectors, search, space))
    sample, ground_truth = sample_ground_truth(vectors, candidates, search, space)
    if ground_truth.isEmpty():
        return ground_truth
    index = CellIndex(candidates)
    members = index.placed(candidates, _CELLS_PER_VECTOR, space)
    neighbour_cells = members.select(*item_keys, "cell").withColumnRenamed(
        "id", "neighbour"
    )
    probes_needed = (
        ground_truth.join(neighbour_cells, [*space, "neighbour"])
        .join(index.placed(sample, len(index), space), [*item_keys, "cell"])
        .groupBy(*item_keys, "neighbour")
        .agg(F.min("visit").alias("visit"))
    )
    n_probes = math.ceil(probes_needed.agg(percentile("visit", recall)).first()[0])

    probes = index.placed(vectors, n_probes, space)
    lists = Grid(probes, members, space).search(search, (vectors, candidates))
    complete_lists = materialize(
        merge_neighbour_lists(lists, search, space, n_probes)
    ).where(size("found") == k)
    incomplete_queries = materialize(
        vectors.join(complete_lists, item_keys, "left_anti")
    )
    fallback_lists = merge_scan_lists(
        Grid.of_spaces(incomplete_queries, candidates, space), search, space
    )
    return explode_to_pairs(complete_lists.unionByName(fallback_lists))


def find_exact_neighbours_in_cells(
    queries: DataFrame,
    candidates: DataFrame,
    search: SearchConfig,
    space: Sequence[str],
) -> DataFrame:
    """The Euclidean lists of `gamekin.operators.neighbours.nearest_lists`, for dense vectors.

    A query's closest cells give it a radius. It then visits only the cells whose outermost member
    could lie within that radius. If the vectors are few, or so evenly spread that this
    would copy queries more often than a scan does, they are scanned.
    """
    item_keys = ["id", *space]
    scan = Grid.of_spaces(queries, candidates, space)
    if scan.smaller_side <= Sizes.of(queries.sparkSession).scan_rows:
        return merge_scan_lists(scan, search, space)
    index = CellIndex(candidates)
    vectors = (queries, candidates)
    members = index.placed(candidates, 1, space)
    initial_grid = Grid(index.placed(queries, _INITIAL_PROBES, space), members, space)
    initial_lists = materialize(
        merge_neighbour_lists(
            initial_grid.search(search, vectors), search, space, scan.most_slots
        )
    )
    cell_radii = np.full(len(index), -np.inf)
    for cell, cell_radius in members.groupBy("cell").agg(F.max("gap")).collect():
        cell_radii[cell] = cell_radius

    n_bonuses = size("groups") if search.additive else signum(size("groups"))
    kth_distance = get("found", search.k - 1)["distance"]
    bounded_queries = (
        with_optional_columns(queries)
        .join(
            initial_lists.select(*item_keys, kth_distance.alias("radius")),
            item_keys,
            "left",
        )
        .fillna({"radius": float(search.radius)})
        .select(
            *item_keys,
            bulk(),
            "weights",
            "radius",
            (search.bonus * n_bonuses).alias("bonus"),
        )
    )

    def compute_cutoff(distances: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        raw_radii = np.minimum(
            batch["radius"].to_numpy() + batch["bonus"].to_numpy(), distances.max()
        )
        # The tolerance exceeds any distance error from rounding or loss of precision.
        return raw_radii[:, None] + cell_radii + 1e-5 * (1 + distances)

    def find_extra_probes(df: DataFrame) -> DataFrame:
        return (
            index.visits(df, compute_cutoff)
            .where(col("visit") > _INITIAL_PROBES)
            .drop("weights")
        )

    sample = materialize(bounded_queries.orderBy(xxhash64("id")).limit(_BATCH_SIZE))
    if find_extra_probes(sample).count() > scan.most_slots * sample.count():
        return merge_scan_lists(scan, search, space)
    extra_lists = Grid(
        materialize(find_extra_probes(bounded_queries)), members, space
    ).search(search, vectors)
    return merge_neighbour_lists(
        initial_lists.unionByName(extra_lists.drop("radius")),
        search,
        space,
        scan.most_slots,
    )
