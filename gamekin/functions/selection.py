"""Top-k neighbour selection from candidate pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamekin.functions.distances import SearchConfig
from gamekin.functions.sparse import cumcount


def factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes. Null gets its own code."""
    return (
        pc.dictionary_encode(values, null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def argsort_entries(
    list_ids: np.ndarray, distances: np.ndarray, tie_ranks: np.ndarray
) -> np.ndarray:
    """Return the indices that sort entries by list id, distance and tie-break rank."""
    keys = list_ids, np.unique(distances, return_inverse=True)[1], tie_ranks
    return np.argsort(
        np.ravel_multi_index(keys, [key.max(initial=0) + 1 for key in keys])
    )


def apply_quotas(
    order: np.ndarray,
    list_ids: np.ndarray,
    owners: np.ndarray | None,
    config: SearchConfig,
) -> np.ndarray:
    """Filter sorted entry indices to those within each list's per-owner and top-k limits."""
    if config.per_owner:
        list_owner_keys = list_ids[order] * (owners.max(initial=0) + 1) + owners[order]
        order = order[cumcount(list_owner_keys) < config.per_owner]
    return order[cumcount(list_ids[order]) < config.k] if config.k else order


def select_top_neighbours(
    candidates: pa.ListArray, config: SearchConfig
) -> pa.ListArray:
    """Select the top neighbours per row, deduplicating to the nearest entry per neighbour."""
    entries = candidates.flatten()
    list_ids = candidates.value_parent_indices().to_numpy()
    neighbours = pc.dictionary_encode(entries.field("neighbour"))
    ranks = pc.rank(neighbours.dictionary, config.tie_order).to_numpy().astype(np.int64)
    tie_ranks = ranks[neighbours.indices.to_numpy()]
    order = argsort_entries(list_ids, entries.field("distance").to_numpy(), tie_ranks)
    order = order[cumcount(list_ids[order] * (len(ranks) + 1) + tie_ranks[order]) == 0]
    owners = factorize(entries.field("owner")) if config.per_owner else None
    order = apply_quotas(order, list_ids, owners, config)
    offsets = np.searchsorted(list_ids[order], np.arange(len(candidates) + 1))
    return pa.ListArray.from_arrays(offsets, entries.take(order))
