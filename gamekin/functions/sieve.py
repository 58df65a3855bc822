"""Exact neighbour search within a tile, for queries with a known search radius.

Two bounds prune most pairs before distances are computed, with no false negatives:

* Prefix filter: with terms ordered from rare to frequent, two vectors are at least as far apart as
  their prefixes before the first shared term (Anastasiu and Karypis, ICDE 2014). A query therefore
  scans a term's posting list only for candidates with a small enough prefix norm.
* Sketch filter: a *sketch* buckets the terms into a few columns, each holding its bucket's L2 norm.
  The dot product of two sketches is an upper bound on that of the vectors, and one matrix
  multiplication computes it for many pairs.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from gamekin.functions.distances import SearchConfig
from gamekin.functions.sparse import SparseRows, find_run_starts
from gamekin.functions.tile_search import Pairs, Tile, find_tile_neighbours

# A term is rare if at most this many pairs share it. Its products are computed individually.
_RARE_PAIRS = 512
# Other terms are indexed in posting lists if at most this fraction of pairs shares them, unless the
# average pair would appear in more than this many lists, as happens with long texts.
_LISTED_SHARE, _MOST_MEETINGS = 1 / 64, 2
# Sketch column counts: dedicated columns for the most frequent terms, minimum buckets for the
# remaining terms, and group columns.
_OWN, _FOLDED, _GROUPS = 96, 96, 6
# Per-task memory limits: elements in the candidate sketches, elements in any other array, and
# queries per chunk.
_MOST_SKETCHED = 2**24
_MOST_NUMBERS = 2**22
_STRIP = 128
# A query is poorly pruned if more than this fraction of candidates passes the filters. Falling back
# to a full search pays off once such queries total this many pairs per candidate.
_CROWDED_SHARE, _FULL_SEARCH_COST = 1 / 32, 32
# Largest squared magnitude that can be summed safely in float32.
_MAX_MAGNITUDE = 1e30
# Near-duplicate threshold on squared distance, as a fraction of the query's squared norm.
_NEAR_DUPLICATE_TOLERANCE = 1e-3

# (query positions within a batch, candidate row indices)
_CandidatePairs = tuple[np.ndarray, np.ndarray]


def find_prefiltered_neighbours(
    rows: pa.RecordBatch, config: SearchConfig, space: list[str]
) -> Iterator[pa.RecordBatch]:
    """Like `find_tile_neighbours`, but results may omit candidates in the query's own `cell`.

    `rows` must contain the candidates in tie-break order, followed by the queries.
    """
    tile = _InvertedIndexTile(rows, config)
    for shortlist in tile.shortlists():
        yield tile.lists(shortlist, space)
    if tile.crowded.any():
        fallback_rows = rows.take(
            np.concatenate([tile.candidates, np.flatnonzero(tile.crowded)])
        )
        del tile
        yield from find_tile_neighbours(pa.table(fallback_rows), config, space)


class _InvertedIndexTile(Tile):
    """A tile with an inverted index from terms to candidates.

    Attributes:
        heads: Squared norm of each row's rare and indexed terms; the sort key of `candidates`.
        reach: Per query, the maximum squared distance that can fall within its radius.
        crowded: Row mask of poorly pruned queries that fall back to a full search.
    """

    def __init__(self, rows: pa.RecordBatch, config: SearchConfig):
        super().__init__(rows, config)
        vectors = self.vectors
        self.cells = rows["cell"].to_numpy()
        self.squares = vectors.totals(vectors.values**2)
        self.limit(self.queries, self.radii[self.queries])
        self.reach = config.squares(self.limits, self.n_groups)
        self.crowded = np.zeros(len(rows), bool)
        self.excess = 0
        self.crowded[self.queries] = (
            self.reach[self.queries] + self.squares.max() > _MAX_MAGNITUDE
        )

        pair_counts = self.holders * self.askers
        total_pairs = self.queries[0] * len(self.queries)
        is_rare = pair_counts <= _RARE_PAIRS
        self.rare = vectors.select(is_rare & (pair_counts > 0))
        self.frequent = vectors.select(~is_rare)
        self.tails = np.sqrt(self.frequent.totals(self.frequent.values**2))
        rare_sq_norms = np.maximum(self.squares - self.tails**2, 0)
        pair_counts = pair_counts[~is_rare]
        self.ranks = np.argsort(np.argsort(-pair_counts))

        is_indexed = pair_counts <= _LISTED_SHARE * total_pairs
        is_indexed &= pair_counts[is_indexed].sum() <= _MOST_MEETINGS * total_pairs
        indexed = self.frequent.select(is_indexed)
        self.heads = (
            rare_sq_norms + indexed.totals(indexed.values**2) - 1e-6 * self.squares
        )
        self.before = self._parts_before(indexed, self.ranks[is_indexed], rare_sq_norms)

        self.candidates = self.candidates[np.argsort(self.heads[self.candidates])]
        self.places_by_term = self.rare.take(self.candidates).transposed()
        prefixes = self.before.take(self.candidates)
        self.span = 4 * self.squares.max() + 1
        keys = self.keys(prefixes.columns, prefixes.values)
        order = np.argsort(keys)
        self.holder_keys, self.holder_rows = (
            keys[order],
            self.candidates[prefixes.rows()[order]],
        )

    def keys(self, terms: np.ndarray, sq_norms: np.ndarray | float) -> np.ndarray:
        """Build composite keys that sort by term, then by squared norm."""
        return terms + np.clip(sq_norms / self.span, 0, 0.5)

    def shortlists(self) -> Iterator[Pairs]:
        """Yield candidate pairs with their squared distances, in batches of queries."""
        queries = self.queries[~self.crowded[self.queries]]
        queries = queries[np.argsort(self.cells[queries], kind="stable")]
        # A query with more terms needs a wider sketch.
        doublings = np.ceil(
            np.log2(np.maximum(self.frequent.lengths[queries] / _FOLDED, 1))
        )
        max_width = max(_MOST_SKETCHED // len(self.candidates), _FOLDED)
        widths = np.minimum(_FOLDED << doublings.astype(int), max_width)
        for width in np.unique(widths):
            candidate_sketches = self.sketches(self.candidates, width)
            query_group = queries[widths == width]
            for batch in _split_by_weight(
                query_group,
                np.full(len(query_group), candidate_sketches.shape[1] / _MOST_NUMBERS),
            ):
                query, candidate = _QueryBatch(
                    self, batch, candidate_sketches, width
                ).survivors()
                starts = find_run_starts(query)
                chunk_ids = (
                    np.cumsum(self.vectors.lengths[candidate] + 1)[starts]
                    * 8
                    // _MOST_NUMBERS
                )
                splits = starts[find_run_starts(chunk_ids)[1:]]
                yield from map(
                    self._measured, np.split(query, splits), np.split(candidate, splits)
                )

    def sketches(
        self, rows: np.ndarray, width: int, asking: bool = False
    ) -> np.ndarray:
        """Build candidate sketches, or query sketches if `asking` is true.

        A query-candidate dot product is negative only if the pair is outside the radius.
        """
        terms = self.frequent.take(rows)
        n_columns = _OWN + width + _GROUPS + 2
        columns = np.where(self.ranks < _OWN, self.ranks, _OWN + self.ranks % width)
        sketches = np.zeros((len(rows), n_columns), np.float32)
        flat_idx = terms.rows() * n_columns + columns[terms.columns]
        np.add.at(
            sketches.reshape(-1), flat_idx, (2 * terms.values**2).astype(np.float32)
        )
        np.sqrt(sketches, out=sketches)

        # Upper bound on float32 rounding error, relative to the sum of squares.
        tolerance = (n_columns + self.frequent.lengths.max()) * 2.0**-21
        bias = (tolerance - 1) * self.squares[rows]
        group_weights = np.ones(len(rows))
        if asking:
            base_sq_radii = self.search.squares(self.limits[rows], 0)
            n_bonuses = (
                np.maximum(self.n_groups[rows], 1) if self.search.additive else 1
            )
            bias += (1 + tolerance) * base_sq_radii
            group_weights = (
                (1 + tolerance) * (self.reach[rows] - base_sq_radii) / n_bonuses
            )
        for groups in self.groups[:, rows]:
            members = np.flatnonzero(groups >= 0)
            sketches[
                members, _OWN + width + groups[members] % _GROUPS
            ] += group_weights[members]
        sketches[:, -2], sketches[:, -1] = (bias, 1) if asking else (1, bias)
        return sketches

    def _parts_before(
        self, indexed: SparseRows, ranks: np.ndarray, rare_sq_norms: np.ndarray
    ) -> SparseRows:
        """Return a slight underestimate of the squared prefix norm per row and indexed term."""
        rows = indexed.rows()
        order = np.argsort(
            rows * len(self.ranks) - ranks[indexed.columns], kind="stable"
        )
        # Normalize per row so a very large norm does not cost other rows precision in the cumsum.
        sq_norms = self.squares[rows] + np.finfo(float).tiny
        cumulative = np.append(0, np.cumsum(indexed.values[order] ** 2 / sq_norms))
        prefix_sq_norms = (
            rare_sq_norms[rows]
            + (cumulative[:-1] - cumulative[indexed.starts][rows] - 1e-6) * sq_norms
        )
        return SparseRows(
            indexed.lengths, indexed.columns[order], prefix_sq_norms, indexed.width
        )

    def _measured(self, query: np.ndarray, candidate: np.ndarray) -> Pairs:
        dots = self.vectors.dots(query, candidate)
        sq_distances = self.squares[query] + self.squares[candidate] - 2 * dots
        in_radius = sq_distances <= self.reach[query] + 1e-6 * self.squares[query]
        # Large-norm near duplicates lose precision here. Zero them so `ranked` recomputes per term.
        sq_distances[sq_distances < _NEAR_DUPLICATE_TOLERANCE * self.squares[query]] = 0
        return Pairs(query, candidate, sq_distances).take(np.flatnonzero(in_radius))


class _QueryBatch:
    """A batch of a tile's queries, sketched at the same width as the candidates."""

    def __init__(
        self,
        tile: _InvertedIndexTile,
        queries: np.ndarray,
        candidate_sketches: np.ndarray,
        width: int,
    ):
        self.sieve = tile
        self.queries = queries
        self.held = candidate_sketches
        self.asking = tile.sketches(queries, width, asking=True)

    def survivors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of pairs that pass both filters, deduplicated and sorted by query."""
        tile = self.sieve
        n_rows = len(self.sieve.rows)
        n_candidates = len(self.held)
        max_pairs = 4 * (tile.search.k or 0) + _CROWDED_SHARE * n_candidates
        counts = np.zeros(n_rows, np.int64)
        key_chunks = [np.empty(0, np.int64)]
        for query_pos, candidate in chain(self._met_by_heads(), self._met_on_lists()):
            query = self.queries[query_pos]
            is_cross_cell = tile.cells[query] != tile.cells[candidate]
            query = query[is_cross_cell]
            candidate = candidate[is_cross_cell]
            np.add.at(counts, query, 1)
            over_limit = query[counts[query] > max_pairs]
            tile.excess += len(over_limit)
            if tile.excess > _FULL_SEARCH_COST * n_candidates:
                tile.crowded[over_limit] = True
            key_chunks.append((query * n_rows + candidate)[~tile.crowded[query]])
        pair_keys = np.concatenate(key_chunks)
        key_chunks.clear()
        pair_keys.sort()
        query, candidate = np.divmod(pair_keys[find_run_starts(pair_keys)], n_rows)
        return query[~tile.crowded[query]], candidate[~tile.crowded[query]]

    def _met_on_lists(self) -> Iterator[_CandidatePairs]:
        """Yield candidate pairs that share an indexed term but no rare term."""
        tile = self.sieve
        prefixes = self.sieve.before.take(self.queries)
        budget = tile.reach[self.queries][prefixes.rows()] - prefixes.values
        keys = tile.keys(prefixes.columns, budget)[budget >= 0]
        order = np.argsort(keys)
        keys, query_pos = keys[order], prefixes.rows()[budget >= 0][order]
        offsets = np.searchsorted(tile.holder_keys, np.floor(keys))
        counts = np.searchsorted(tile.holder_keys, keys, "right") - offsets
        query_pos, offsets, counts = (
            column[counts > 0] for column in (query_pos, offsets, counts)
        )

        candidate_pos = np.empty(len(tile.rows), np.int64)
        candidate_pos[tile.candidates] = np.arange(len(tile.candidates))
        starts = find_run_starts(offsets).tolist()
        for start, stop in zip(starts, [*starts[1:], len(offsets)]):
            postings = tile.holder_rows[
                offsets[start] : offsets[start] + counts[stop - 1]
            ]
            candidate_sketches = self.held.take(candidate_pos[postings], axis=0)
            # Use a small chunk for the few queries with the largest budget, then grow the chunks.
            chunk_size = _STRIP // 4
            while stop > start:
                chunk = query_pos[max(stop - chunk_size, start) : stop]
                count = counts[stop - 1]
                hits = np.flatnonzero(
                    self.asking.take(chunk, axis=0) @ candidate_sketches[:count].T >= 0
                )
                if len(hits):
                    yield chunk[hits // count], postings[hits % count]
                stop = stop - chunk_size
                chunk_size = min(
                    2 * chunk_size, max(_MOST_NUMBERS // 16 // count, _STRIP)
                )

    def _met_by_heads(self) -> Iterator[_CandidatePairs]:
        """Yield candidate pairs that share a rare term or have no indexed term in common."""
        tile = self.sieve
        budget = self.sieve.reach[self.queries] - self.sieve.heads[self.queries]
        counts = np.searchsorted(tile.heads[tile.candidates], budget, "right")
        rare = tile.rare.take(self.queries)
        order = np.argsort(budget)
        costs = rare.totals(tile.places_by_term.lengths[rare.columns]) * 8 + counts
        # With indexed terms excluded, the few columns for the more frequent terms may be enough.
        n_unindexed = tile.frequent.width - tile.before.width
        query_sketches = self.asking
        prune_columns = tile.before.width > 0 and n_unindexed <= _OWN
        candidate_sketches = self.held[: counts.max()]
        if prune_columns:
            columns = np.r_[:n_unindexed, -_GROUPS - 2 : 0]
            query_sketches = query_sketches.take(columns, axis=1)
            candidate_sketches = candidate_sketches.take(columns, axis=1)
        for chunk in _split_by_weight(
            order, np.maximum(costs[order] / _MOST_NUMBERS, 0.25 / _STRIP)
        ):
            rows, candidate_pos, rare_dots = rare.take(chunk).times(tile.places_by_term)
            count = counts[chunk[-1]]
            block = query_sketches[chunk] @ candidate_sketches[:count].T
            in_block = candidate_pos < (0 if prune_columns else count)
            block[rows[in_block], candidate_pos[in_block]] += 2 * rare_dots[in_block]
            hits = np.flatnonzero(block >= 0)
            yield chunk[hits // count], tile.candidates[hits % count]
            yield from self._met_singly(
                chunk[rows[~in_block]], candidate_pos[~in_block], rare_dots[~in_block]
            )

    def _met_singly(
        self, query_pos: np.ndarray, candidate_pos: np.ndarray, rare_dots: np.ndarray
    ) -> Iterator[_CandidatePairs]:
        """Yield the pairs that may be within the radius, given their rare-term dot products."""
        tile = self.sieve
        query = self.queries[query_pos]
        candidate = tile.candidates[candidate_pos]
        sq_norm_sums = (tile.squares[query] + tile.squares[candidate]) * (1 - 1e-6)
        lower_bounds = sq_norm_sums - 2 * (
            rare_dots + tile.tails[query] * tile.tails[candidate]
        )
        unpruned = np.flatnonzero(lower_bounds <= tile.reach[query])
        chunk_size = max(_MOST_NUMBERS // 64 // self.held.shape[1], 1)
        for start in range(0, len(unpruned), chunk_size):
            chunk = unpruned[start : start + chunk_size]
            sketch_dots = np.vecdot(
                self.asking.take(query_pos[chunk], 0),
                self.held.take(candidate_pos[chunk], 0),
            )
            hits = chunk[sketch_dots + 2 * rare_dots[chunk] >= 0]
            yield query_pos[hits], candidate[hits]


def _split_by_weight(items: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Split `items` into contiguous chunks whose `weights` sum to about 1."""
    return np.split(items, find_run_starts(np.cumsum(weights) // 1)[1:])
