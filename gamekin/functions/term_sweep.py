"""Exact nearest-neighbour search within a large tile of sparse vectors.

Terms are accumulated into *sketches* by descending frequency, as in `gamekin.functions.sieve`.
A pair is generated when its rarest shared term is processed. Both vectors' remaining terms then
contribute fully to their squared distance, so only rows with small residual norms need comparing,
and the residuals do not loosen the sketch bounds. Search radii shrink as pairs are found.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gamekin.functions.distances import SearchConfig
from gamekin.functions.sparse import SparseRows, cumcount, find_run_starts
from gamekin.functions.tile_search import Pairs, Tile, find_tile_neighbours

# Number of sketch columns for terms and for groups. Two more encode the norms and the radius.
_WIDTH, _GROUPS = 120, 6
# Number of most frequent terms treated as common. They are processed together, one per column.
_COMMON = 100
# A term is rare if at most this many pairs share it. Its products are computed individually.
_RARE_PAIRS = 512
# Per-task memory limits: queries per batch, elements per matrix product, buffered pairs awaiting
# evaluation, and neighbour entries ranked at once.
_STRIP = 128
_MOST_NUMBERS = 2**19
_MOST_WAITING = 2**22
_MOST_RANKED = 2**15
# Low-norm candidates probed per requested neighbour when seeding a query's neighbour list.
_PROBED = 64
# A query that must evaluate more than this fraction of the candidates falls back to a full search.
_CROWDED_SHARE = 1 / 16
# Largest squared value that can be summed safely in float32.
_LARGEST = 1e30
# Near-duplicate threshold on squared distance, relative to the query's squared norm.
_NEAR_COPY = 1e-3

# Parallel arrays of query and candidate row indices.
_CandidatePairs = tuple[np.ndarray, np.ndarray]


def find_neighbours_by_sweep(
    rows: pa.RecordBatch, search: SearchConfig, space: list[str]
) -> Iterator[pa.RecordBatch]:
    """Like `find_tile_neighbours`, but expects candidates in tie-break order, then queries."""
    if rows["is_query"].true_count in (0, len(rows)):
        return
    tile = _TermSweepTile(rows, search)
    for shortlist in tile.shortlists():
        yield tile.lists(shortlist, space)
    if tile.crowded.any():
        fallback_rows = rows.take(
            np.concatenate([tile.candidates, np.flatnonzero(tile.crowded)])
        )
        del tile
        yield from find_tile_neighbours(pa.table(fallback_rows), search, space)


class _TermSweepTile(Tile):
    """A tile whose terms are accumulated into sketches incrementally.

    Attributes:
        sketches: One sketch per row. The dot product of a query's and a candidate's is negative
            only if the terms processed so far put the pair outside the radius.
        left: Per row, a slight underestimate of the squared norm of the unprocessed terms.
        reach: Per query, the maximum squared distance that can fall within its radius.
        crowded: Per row, whether it is a query that the bounds cannot prune effectively.
        found: The pairs found within `reach` so far, keyed by query block index.
    """

    def __init__(self, rows: pa.RecordBatch, search: SearchConfig):
        super().__init__(rows, search)
        self.squares = self.vectors.totals(self.vectors.values**2)
        self.sketches = np.zeros((len(rows), _WIDTH + _GROUPS + 2), np.float32)
        self.left = (1 - 1e-6) * self.squares
        self.reach = np.full(len(rows), np.inf)
        self.crowded = np.zeros(len(rows), bool)
        self.n_measured = np.zeros(len(rows), np.int64)
        # Upper bound on float32 rounding error, relative to the squares being summed.
        self.slack = (self.sketches.shape[1] + self.vectors.lengths.max()) * 2.0**-21
        self.run_length = max(_MOST_RANKED // search.k, 1)
        self.found: dict[int, Pairs] = {}

    def shortlists(self) -> Iterator[Pairs]:
        """Yield candidate pairs with squared distances, one block of queries at a time."""
        too_many_terms = self.vectors.lengths[self.queries] > _WIDTH
        self.crowded[self.queries] = too_many_terms | (self.squares.max() > _LARGEST)
        if self.crowded[self.queries].all():
            return
        n_pairs = self.holders * self.askers
        by_frequency = np.argsort(-n_pairs)
        is_common = np.bincount(by_frequency[:_COMMON], minlength=len(n_pairs)) > 0
        self._start_sketches(self.vectors.select(is_common))
        self._measure(self._first_picks())
        unbounded_queries = self.queries[np.isinf(self.limits[self.queries])]
        self._narrow(unbounded_queries, self.radii[unbounded_queries])

        is_mid_freq = ~is_common & (n_pairs > _RARE_PAIRS)
        self._measure(self._met(self.queries, self.candidates))
        # Signs are only useful while each column holds a single term.
        np.abs(self.sketches[:, :_COMMON], out=self.sketches[:, :_COMMON])
        self._measure(
            self._met_on_lists(self.vectors.select(is_mid_freq), n_pairs[is_mid_freq])
        )
        self._measure(
            self._met_singly(
                self.vectors.select(~is_common & ~is_mid_freq & (n_pairs > 0))
            )
        )
        while self.found:
            _, pairs = self.found.popitem()
            yield pairs.take(~self.crowded[pairs.query])

    def _start_sketches(self, common: SparseRows) -> None:
        self.sketches[common.rows(), common.columns] = np.sqrt(2) * common.values
        self.left -= common.totals(common.values**2)
        self.sketches[self.candidates, -1] = (self.slack - 1) * self.squares[
            self.candidates
        ]
        self.sketches[self.queries, -1] = 1
        self._weigh(self.candidates, 1, np.ones(len(self.candidates)))
        self.left[np.setdiff1d(np.arange(self.queries[0]), self.candidates, True)] = (
            np.inf
        )

    def _weigh(
        self, rows: np.ndarray, bias: np.ndarray | int, group_weights: np.ndarray
    ) -> None:
        columns = np.zeros((len(rows), _GROUPS + 1), np.float32)
        columns[:, -1] = bias
        for groups in self.groups[:, rows]:
            members = np.flatnonzero(groups >= 0)
            columns[members, groups[members] % _GROUPS] += group_weights[members]
        self.sketches[rows, _WIDTH:-1] = columns

    def _narrow(self, queries: np.ndarray, radii: np.ndarray) -> None:
        """Tighten the search bounds of `queries` to `radii`."""
        self.limit(queries, radii)
        self.reach[queries] = self.search.squares(
            self.limits[queries], self.n_groups[queries]
        )
        self.crowded[queries] |= self.reach[queries] > _LARGEST
        queries = queries[~self.crowded[queries]]
        base_bound = self.search.squares(self.limits[queries], 0)
        steps = np.maximum(self.n_groups[queries], 1) if self.search.additive else 1
        bias = (1 + self.slack) * base_bound + (self.slack - 1) * self.squares[queries]
        self._weigh(
            queries, bias, (1 + self.slack) * (self.reach[queries] - base_bound) / steps
        )

    def _first_picks(self) -> Iterator[_CandidatePairs]:
        """Yield enough low-norm seed candidates to fill the list of each query without a radius.

        Seeds come from distinct *slots*, and no owner has more slots than its quota.
        """
        queries = self.queries[
            np.isinf(self.radii[self.queries]) & ~self.crowded[self.queries]
        ]
        group_weights = 2 * self.search.bonus * np.sqrt(self.squares)
        self._weigh(queries, 0, group_weights[queries])
        adjusted_sq_norms = self.squares - np.median(group_weights) * (
            self.n_groups > 0
        )
        by_norm = self.candidates[np.argsort(adjusted_sq_norms[self.candidates])]
        slots = np.arange(len(by_norm))
        if quota := self.search.per_owner:
            slots = (
                self.owners[by_norm] * quota + cumcount(self.owners[by_norm]) % quota
            )
        slots %= self.search.k * (8 if quota else 2)
        _, first_idx, slots = np.unique(slots, return_index=True, return_inverse=True)
        probes = np.repeat(by_norm[first_idx, None], _PROBED // 2, axis=1)
        ranks = cumcount(slots)
        is_probed = ranks < probes.shape[1]
        probes[slots[is_probed], ranks[is_probed]] = by_norm[is_probed]
        probe_sketches = self.sketches[probes.ravel()]
        for batch in _iter_batches(
            queries, max(_MOST_NUMBERS // len(probe_sketches), 1)
        ):
            scores = (self.sketches[batch] @ probe_sketches.T).reshape(
                -1, *probes.shape
            )
            best_idx = scores.argmax(axis=2)
            best_scores = np.take_along_axis(scores, best_idx[..., None], axis=2)[
                ..., 0
            ]
            slots = np.argsort(-best_scores)[:, : self.search.k + 1]
            seeds = probes[slots, np.take_along_axis(best_idx, slots, axis=1)]
            yield np.repeat(batch, seeds.shape[1]), seeds.ravel()

    def _met_on_lists(
        self, vectors: SparseRows, n_pairs: np.ndarray
    ) -> Iterator[_CandidatePairs]:
        """Yield candidate pairs whose rarest shared term is in `vectors`.

        `n_pairs` is the number of pairs sharing each term.
        """
        postings = vectors.transposed()
        sq_weights = postings.values**2
        for rank, term in enumerate(np.argsort(-n_pairs)):
            span = slice(
                postings.starts[term], postings.starts[term] + postings.lengths[term]
            )
            rows = postings.columns[span]
            column = self.sketches[:, rank % _WIDTH]
            column[rows] = np.sqrt(column[rows] ** 2 + 2 * sq_weights[span])
            self.left[rows] -= sq_weights[span]
            n_candidates = rows.searchsorted(self.queries[0])
            yield from self._met(rows[n_candidates:], rows[:n_candidates])

    def _met(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> Iterator[_CandidatePairs]:
        """Yield pairs that may be within the radius without sharing any unprocessed term."""
        queries = queries[~self.crowded[queries]]
        candidates = candidates[self.left[candidates].argsort()]
        max_residuals = self.reach[queries] - self.left[queries]
        counts = self.left[candidates].searchsorted(max_residuals, "right")
        order = np.argsort(-counts)[: np.count_nonzero(counts)]
        queries = queries[order]
        counts = counts[order]
        start = 0
        sketches = self.sketches.take(candidates[: counts.max(initial=0)], axis=0)
        while start < len(queries):
            count = counts[start]
            batch = queries[start : start + min(_STRIP, _MOST_WAITING // count + 1)]
            matches = np.flatnonzero(
                self.sketches.take(batch, axis=0) @ sketches[:count].T >= 0
            )
            if len(matches):
                yield batch[matches // count], candidates[matches % count]
            start += len(batch)

    def _met_singly(self, rare: SparseRows) -> Iterator[_CandidatePairs]:
        """Yield candidate pairs sharing a rare term. All other terms must already be sketched."""
        postings = rare.take(self.candidates).transposed()
        for batch in _iter_batches(
            self.queries[rare.lengths[self.queries] > 0], 4 * _STRIP
        ):
            query_idx, candidate_idx, products = rare.take(batch).times(postings)
            for chunk in _iter_batches(
                np.arange(len(query_idx)), _MOST_NUMBERS // _WIDTH
            ):
                query = batch[query_idx[chunk]]
                candidate = self.candidates[candidate_idx[chunk]]
                scores = np.vecdot(
                    self.sketches.take(query, 0), self.sketches.take(candidate, 0)
                )
                is_near = scores + 2 * products[chunk] >= 0
                yield query[is_near], candidate[is_near]

    def _measure(self, candidate_pairs: Iterator[_CandidatePairs]) -> None:
        buffer, n_buffered = [], 0
        for query, candidate in candidate_pairs:
            buffer.append(query << 32 | candidate)
            n_buffered += len(query)
            if n_buffered > _MOST_WAITING:
                self._measure_by_runs(np.concatenate(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            self._measure_by_runs(np.concatenate(buffer))

    def _measure_by_runs(self, keys: np.ndarray) -> None:
        keys.sort()
        keys = keys[find_run_starts(keys)]
        self.n_measured += np.bincount(keys >> 32, minlength=len(self.rows))
        self.crowded |= self.n_measured > 16 * self.search.k + _CROWDED_SHARE * len(
            self.candidates
        )
        keys = keys[~self.crowded[keys >> 32]]
        block_ids = (keys >> 32) // self.run_length
        for start, stop in pairwise([*find_run_starts(block_ids), len(keys)]):
            for batch in _iter_batches(keys[start:stop], 4 * _MOST_RANKED):
                self._add(block_ids[start], batch)

    def _add(self, block_id: int, keys: np.ndarray) -> None:
        """Evaluate new pairs. If too many accumulate, keep the top k and tighten the radii."""
        existing = self.found.get(block_id, Pairs(keys[:0], keys[:0], np.empty(0)))
        keys = keys[
            ~_isin_sorted(keys, np.sort(existing.query << 32 | existing.candidate))
        ]
        query, candidate = keys >> 32, keys & (2**32 - 1)
        dots = self.vectors.dots(query, candidate)
        sq_dists = self.squares[query] + self.squares[candidate] - 2 * dots
        is_near = sq_dists <= self.reach[query] + 1e-6 * self.squares[query]
        # Near-duplicates lose precision here. Zero them so `ranked` recomputes them term by term.
        sq_dists[sq_dists < _NEAR_COPY * self.squares[query]] = 0
        new_pairs = Pairs(query, candidate, sq_dists).take(np.flatnonzero(is_near))
        merged = Pairs(*map(np.concatenate, zip(existing, new_pairs)))
        if len(merged.query) > 1.5 * _MOST_RANKED or np.isinf(self.limits[query]).any():
            top_idx, distances = self.best_of(merged)
            merged = merged.take(top_idx)
            offsets = np.append(find_run_starts(merged.query), len(top_idx))
            kth_idx = offsets[1:][np.diff(offsets) == self.search.k] - 1
            self._narrow(merged.query[kth_idx], distances[kth_idx])
        self.found[block_id] = merged


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.append(sorted_keys, -1)[sorted_keys.searchsorted(keys)] == keys


def _iter_batches(items: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (items[start : start + size] for start in range(0, len(items), size))
