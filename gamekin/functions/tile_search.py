"""Exact nearest-neighbour search within one bounded tile of queries and candidates.

Terms are split into a few *common* ones, handled by a dense matrix product, and *rare* ones,
handled by a sparse product. The distance between two vectors' rare components is a lower bound on
their full distance. With candidates sorted by the norm of that component, a query is compared only
with a short prefix of them and with later ones that share enough rare terms.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamekin.functions.distances import SearchConfig
from gamekin.functions.numbers import DECIMALS
from gamekin.functions.selection import argsort_entries, factorize, apply_quotas
from gamekin.functions.sparse import SparseRows, cumcount, find_run_starts

# Per-task memory limits: dense matrix elements, queries per batch, rare-term products per batch,
# and buffered pairs awaiting ranking.
_MAX_DENSE_SIZE = 2**24
_MAX_BATCH_QUERIES = 128
_MAX_PRODUCTS = 2**19
_MOST_WAITING = 2**17
# Number of candidates evaluated first to determine how many of the rest can be pruned.
_PROBE_SIZE = 384
# Cost of evaluating a pair individually, relative to one pair in a matrix product.
_PAIR_COST = 64
# Below this fraction of |a|^2, |a|^2 + |b|^2 - 2ab suffers from catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-8


def find_tile_neighbours(
    table: pa.Table, search: SearchConfig, space: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a row for each query that has neighbours among the tile's candidates.

    `found` lists them, nearest first. `radius` is the query's radius, tightened to the k-th
    neighbour's distance if the list is full.
    """
    (rows,) = table.sort_by(
        [("is_query", "ascending"), ("id", search.tie_order)]
    ).to_batches()
    if rows["is_query"].true_count in (0, len(rows)):
        return
    tile = _SplitTile(rows, search)
    for shortlist in tile.shortlists():
        yield tile.lists(shortlist, space)


class Pairs(NamedTuple):
    """Query and candidate row indices, with each pair's distance or squared distance."""

    query: np.ndarray
    candidate: np.ndarray
    value: np.ndarray

    def take(self, indexer: np.ndarray) -> "Pairs":
        return self._make(column[indexer] for column in self)


def _concat_pairs(parts: Iterable[Pairs]) -> Pairs:
    return Pairs(*map(np.concatenate, zip(*parts)))


class Tile:
    """A tile's vectors, indexed by row. Candidates come first, in tie-break order.

    Attributes:
        candidates: Row indices of the candidates eligible to be neighbours.
        limits: Per row, an upper bound on neighbour distance. It never increases.
        holders, askers: Per term, the number of candidates and of queries that contain it.
        squares: Per row, the squared norm, computed by the subclass.
    """

    squares: np.ndarray

    def __init__(self, rows: pa.RecordBatch, search: SearchConfig):
        self.rows = rows
        self.search = search
        n_candidates = rows["is_query"].false_count
        self.queries = np.arange(n_candidates, len(rows))
        self.digests = rows["digest"].to_numpy()
        self.radii = rows["radius"].to_numpy()
        self.limits = np.full(len(rows), np.inf)
        self.itself = (
            pc.index_in(rows["id"], rows["id"][:n_candidates]).fill_null(-1).to_numpy()
        )
        self.owners = factorize(rows["owner"])

        # One column of groups per row. Query and candidate padding differs so it never matches.
        groups = SparseRows.from_lists(rows["groups"], rows["groups"])
        self.n_groups = groups.lengths
        self.groups = np.full((groups.lengths.max(), len(rows)), -1, np.int32)
        self.groups[:, n_candidates:] = -2
        self.groups[cumcount(groups.rows()), groups.rows()] = groups.columns
        # Rows with disjoint bitmasks share no group.
        bits = np.where(self.groups < 0, 0, 1 << self.groups % 8)
        self.group_bits = np.bitwise_or.reduce(bits, axis=0).astype(np.uint8)
        group_sizes = np.bincount(groups.columns, groups.rows() < n_candidates)
        self.shared_with_all = groups.totals(
            group_sizes[groups.columns] == n_candidates
        )

        self.vectors = SparseRows.from_lists(rows["terms"], rows["weights"])
        width = self.vectors.width
        terms_by_side = np.split(
            self.vectors.columns, [self.vectors.lengths[:n_candidates].sum()]
        )
        self.holders, self.askers = (
            np.bincount(terms, minlength=width) for terms in terms_by_side
        )

        # A candidate that ranks behind k + 1 of its duplicates can never be a neighbour.
        duplicate_rank = cumcount(rows["kind"][:n_candidates].to_numpy())
        self.candidates = np.flatnonzero(duplicate_rank <= (search.k or n_candidates))

    def lists(self, shortlist: Pairs, space: list[str]) -> pa.RecordBatch:
        """Build each query's neighbour list from all its candidate pairs and squared distances."""
        rows, (query, candidate, distance) = self.rows, self.ranked(shortlist)
        shared = self.shared_groups(query, candidate)
        entries = {
            "distance": distance,
            "neighbour": rows["id"].take(candidate),
            "shared": shared,
        }
        if self.search.per_owner:
            entries["owner"] = rows["owner"].take(candidate)

        offsets = np.append(find_run_starts(query), len(query))
        neighbours = pa.ListArray.from_arrays(
            offsets, pa.record_batch(entries).to_struct_array()
        )
        query_rows = query[offsets[:-1]]
        is_full = np.diff(offsets) == self.search.k
        radius = pa.array(
            np.where(is_full, distance[offsets[1:] - 1], self.radii[query_rows])
        )
        result = rows.select([*space, "id"]).take(query_rows)
        return result.append_column("radius", radius).append_column("found", neighbours)

    def ranked(self, shortlist: Pairs) -> Pairs:
        """Return the selected neighbour pairs in rank order, with rounded distances."""
        top_idx, distances = self.best_of(shortlist)
        return Pairs(shortlist.query[top_idx], shortlist.candidate[top_idx], distances)

    def best_of(self, shortlist: Pairs) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortlist indices and distances of the `ranked` pairs."""
        query, candidate, sq_dists = shortlist
        inexact = np.flatnonzero(
            sq_dists < _CANCELLATION_TOLERANCE * self.squares[query]
        )
        sq_dists[inexact] = 0
        inexact = inexact[
            self.digests[query[inexact]] != self.digests[candidate[inexact]]
        ]
        if len(inexact):
            sq_dists[inexact] = self.vectors.squared_differences(
                query[inexact], candidate[inexact]
            )
        distance = self.search.distances(sq_dists, self.shared_groups(query, candidate))
        distance = np.round(distance, DECIMALS) + 0.0
        is_near = distance <= np.minimum(self.radii[query], self.limits[query])
        matches = np.flatnonzero(is_near & (candidate != self.itself[query]))
        order = matches[
            argsort_entries(query[matches], distance[matches], candidate[matches])
        ]
        top_idx = apply_quotas(order, query, self.owners[candidate], self.search)
        return top_idx, distance[top_idx]

    def limit(self, query: np.ndarray, limits: np.ndarray) -> None:
        # The margin exceeds any distance error from rounding or cancellation.
        margin = 10.0**-DECIMALS * (2 + np.sqrt(self.squares[query]) + np.abs(limits))
        self.limits[query] = limits + margin

    def shared_groups(self, query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        shared = np.zeros(len(query), np.int32)
        candidate_groups = self.groups.take(candidate, axis=1)
        for group_ids in self.groups[: self.n_groups[query].max(initial=0)]:
            shared += (group_ids[query] == candidate_groups).any(axis=0)
        return shared


class _SplitTile(Tile):
    """A tile whose terms are split into common and rare ones.

    `candidates` is sorted by ascending rare-component norm. The `*_by_place` attributes and
    `places_by_term` refer to positions in that array.
    """

    def __init__(self, rows: pa.RecordBatch, search: SearchConfig):
        super().__init__(rows, search)
        is_common = self._common_terms(rows["is_query"].false_count)
        self.common, self.rare = self.vectors.select(is_common), self.vectors.select(
            ~is_common
        )
        self.rare_squares = self.rare.totals(self.rare.values**2)
        self.squares = self.rare_squares + self.common.totals(self.common.values**2)

        order = np.argsort(self.rare_squares[self.candidates], kind="stable")
        self.candidates = self.candidates[order]
        self.rare_squares_by_place = self.rare_squares[self.candidates]
        self.common_by_place = self.common.take(self.candidates).dense()
        self.places_by_term = self.rare.take(self.candidates).transposed()

    def shortlists(self) -> Iterator[Pairs]:
        """Yield candidate pairs with squared distances, one block of queries at a time."""
        # Batch together queries that are likely to have similar search bounds.
        origin_distances = self.search.distances(self.squares[self.queries])
        queries = self.queries[np.argsort(self.room(self.queries, origin_distances))]
        n_products = self.rare.totals(self.places_by_term.lengths[self.rare.columns])[
            queries
        ]
        cumulative_cost = np.cumsum(
            np.maximum(n_products / _MAX_PRODUCTS, 1 / _MAX_BATCH_QUERIES)
        )
        batches, buffer = (
            np.split(queries, find_run_starts(cumulative_cost // 1)[1:]),
            [],
        )
        for batch in batches:
            buffer += _QueryBatch(self, batch).shortlist()
            if (
                batch is batches[-1]
                or sum(len(pairs.query) for pairs in buffer) > _MOST_WAITING
            ):
                yield _concat_pairs(buffer)
                buffer = []

    def room(self, query: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the squared-distance budget for `limits`, minus the query's squared rare norm."""
        return (
            self.search.squares(limits, self.n_groups[query]) - self.rare_squares[query]
        )

    def _common_terms(self, n_candidates: int) -> np.ndarray:
        candidate_freq = self.holders
        query_freq = self.askers
        common = np.flatnonzero(
            (candidate_freq > 2.5 * math.sqrt(n_candidates)) & (query_freq > 0)
        )
        top_idx = np.argsort(-candidate_freq[common] * query_freq[common])[
            : _MAX_DENSE_SIZE // len(self.radii)
        ]
        return np.bincount(common[top_idx], minlength=self.vectors.width) > 0


class _QueryBatch:
    """A batch of a tile's queries whose distances are computed together."""

    def __init__(self, tile: _SplitTile, queries: np.ndarray):
        self.tile = tile
        self.search = tile.search
        self.queries = queries
        self.common = tile.common.take(queries).dense()
        self.rows, self.places, self.products = tile.rare.take(queries).times(
            tile.places_by_term
        )

    def shortlist(self) -> list[Pairs]:
        tile = self.tile
        n_candidates = len(self.tile.candidates)
        sq_dists = self._measure_first(_PROBE_SIZE + (self.search.k or 0))
        n_in_range = np.searchsorted(
            tile.rare_squares_by_place, self._room().max(), "right"
        )
        count = max(sq_dists.shape[1], n_in_range)
        tail_idx = self._promising_after(count)
        if len(tail_idx) * _PAIR_COST > len(self.queries) * (n_candidates - count):
            count, tail_idx = n_candidates, tail_idx[:0]
        if count > sq_dists.shape[1]:
            sq_dists = self._measure_first(count)

        idx = np.flatnonzero(self._is_near(sq_dists))
        head = Pairs(
            self.queries[idx // count], tile.candidates[idx % count], sq_dists.take(idx)
        )
        return [head, self._measure_each(tail_idx)]

    def _is_near(self, sq_dists: np.ndarray) -> np.ndarray:
        """Flag prefix candidates that may be within the limits, allowing for the group bonus."""
        tile = self.tile
        limits = self.tile.limits[self.queries]
        is_near = sq_dists <= self.search.squares(limits, 0)[:, None]
        grouped_idx = np.flatnonzero(tile.n_groups[self.queries])
        queries = self.queries[grouped_idx]
        candidates = tile.candidates[: sq_dists.shape[1]]
        may_share_group = (
            tile.group_bits[queries, None] & tile.group_bits[candidates]
        ) != 0
        max_sq_dists = self.search.squares(limits[grouped_idx], tile.n_groups[queries])
        is_near[grouped_idx] |= may_share_group & (
            sq_dists[grouped_idx] <= max_sq_dists[:, None]
        )
        return is_near

    def _room(self) -> np.ndarray:
        return self.tile.room(self.queries, self.tile.limits[self.queries])

    def _promising_after(self, count: int) -> np.ndarray:
        """Return rare-product indices of candidates past the first `count` that may be in range."""
        tile = self.tile
        deltas = tile.rare_squares_by_place[self.places] - 2 * self.products
        idx = np.flatnonzero(
            (deltas <= self._room()[self.rows]) & (self.places >= count)
        )
        query = self.queries[self.rows[idx]]
        candidate = tile.candidates[self.places[idx]]
        shared = tile.shared_groups(query, candidate)
        lower_bounds = self.search.distances(
            tile.rare_squares[query] + deltas[idx], shared
        )
        return idx[lower_bounds <= tile.limits[query]]

    def _measure_each(self, pair_idx: np.ndarray) -> Pairs:
        tile, rows = self.tile, self.rows[pair_idx]
        query = self.queries[rows]
        candidate = tile.candidates[self.places[pair_idx]]
        vectors = tile.common.take(candidate)
        query_values = self.common.take(
            np.repeat(rows * vectors.width, vectors.lengths) + vectors.columns
        )
        dots = self.products[pair_idx] + vectors.totals(query_values * vectors.values)
        return Pairs(
            query, candidate, tile.squares[query] + tile.squares[candidate] - 2 * dots
        )

    def _measure_first(self, count: int) -> np.ndarray:
        """Return squared distances to the first `count` candidates and tighten the query limits."""
        tile = self.tile
        pair_idx = np.flatnonzero(self.places < count)
        sq_dists = (-2 * self.common) @ tile.common_by_place[:count].T
        sq_dists[self.rows[pair_idx], self.places[pair_idx]] -= (
            2 * self.products[pair_idx]
        )
        sq_dists += tile.squares[tile.candidates[:count]]
        sq_dists += tile.squares[self.queries, None]

        limits = np.minimum(tile.radii[self.queries], self._filling_distances(sq_dists))
        tile.limit(self.queries, limits)
        return sq_dists

    def _filling_distances(self, sq_dists: np.ndarray) -> np.ndarray | float:
        """Return upper bounds on the k-th neighbour distances, allowing for a self-match."""
        k = self.search.k
        per_owner = self.search.per_owner
        if per_owner:
            owners = self.tile.owners[self.tile.candidates[: sq_dists.shape[1]]]
            slots = owners * per_owner + cumcount(owners) % per_owner
            order = np.argsort(slots)
            sq_dists = np.minimum.reduceat(
                sq_dists[:, order], find_run_starts(slots[order]), axis=1
            )
        if k is None or k >= sq_dists.shape[1]:
            return math.inf
        # With many buckets, their minima give nearly the same bound at a fraction of the cost.
        n_buckets = min(sq_dists.shape[1], _PROBE_SIZE + 4 * k)
        truncated = sq_dists[:, : sq_dists.shape[1] // n_buckets * n_buckets]
        bucket_minima = truncated.reshape(len(sq_dists), -1, n_buckets).min(axis=1)
        max_sq_dists = np.partition(bucket_minima, k)[:, k]
        return self.search.distances(
            max_sq_dists, self.tile.shared_with_all[self.queries]
        )
