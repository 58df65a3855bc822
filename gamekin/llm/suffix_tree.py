"""Find the maximal repeats in a suffix subtree that fits in a task's memory.

The tree is stored as an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix
trees with enhanced suffix arrays", 2004): the leaves are the sorted suffixes, and an internal node
of depth d is a maximal run of leaves that share their first d words and then branch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gamekin.llm.words import Words, counts_to_offsets, expand_group_indices

# Sentinel for the word preceding a suffix that cannot be extended to the left.
NO_WORD = ""
_LEAF_BATCH_SIZE = 8_192


class InternalNodes(NamedTuple):
    """The internal nodes at one `depth`, each with its `first` leaf index and its leaf count."""

    depth: int
    first: np.ndarray
    sizes: np.ndarray


def compute_lcp_array(sorted_suffixes: pa.Array) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each suffix and the next."""
    lcp_batches = [np.zeros(0, np.int64)]
    for start in range(0, len(sorted_suffixes) - 1, _LEAF_BATCH_SIZE):
        words = Words.of(sorted_suffixes.slice(start, _LEAF_BATCH_SIZE + 1))
        offsets = np.append(words.starts[words.bounds[:-1]], len(words.data))
        lengths = np.diff(offsets)
        # Compare each byte with the byte at the same offset in the next suffix.
        byte_idx = np.arange(offsets[-2])
        next_bytes = words.data.take(
            byte_idx + np.repeat(lengths[:-1], lengths[:-1]), mode="clip"
        )
        mismatches = np.append(
            np.flatnonzero(words.data[: len(byte_idx)] != next_bytes), len(byte_idx)
        )
        prefix_ends = np.minimum(
            mismatches[np.searchsorted(mismatches, offsets[:-2])],
            offsets[:-2] + np.minimum(lengths[:-1], lengths[1:]),
        )
        lcp_batches.append(np.searchsorted(words.ends, prefix_ends) - words.bounds[:-2])
    return np.concatenate(lcp_batches)


def iter_internal_nodes(lcp: np.ndarray, min_depth: int) -> Iterator[InternalNodes]:
    """Yield the internal nodes at least `min_depth` words deep, parents before their children."""
    branch_idx = np.flatnonzero(lcp >= min_depth)
    while len(branch_idx):
        depth = lcp[branch_idx].min()
        run_starts = np.flatnonzero(np.diff(branch_idx, prepend=-2) > 1)
        is_at_depth = np.minimum.reduceat(lcp[branch_idx], run_starts) == depth
        sizes = np.diff(run_starts, append=len(branch_idx)) + 1
        yield InternalNodes(
            depth, branch_idx[run_starts][is_at_depth], sizes[is_at_depth]
        )
        branch_idx = branch_idx[lcp[branch_idx] > depth]


def find_maximal_repeats(suffixes: pa.Table, min_words: int) -> pa.Table:
    """Return the leaves that start a maximal repeat of `min_words` or more from an earlier document.

    Each leaf has a `suffix`, the word `before` it, and its document's `ordinal`. A node's words are
    always right-maximal; they form a maximal repeat if the words preceding its leaves also differ.
    Each leaf gets the `length` of the deepest such node that contains a leaf from an earlier
    document, and that node's earliest document as `source`.
    """
    # Append a space so every word is terminated and the leaves of a node sort contiguously.
    sort_keys = pc.binary_join_element_wise(suffixes["suffix"], "", " ")
    suffixes = suffixes.take(pc.sort_indices(sort_keys)).combine_chunks()
    ordinals = suffixes["ordinal"].to_numpy()
    prev_words = suffixes["before"].chunk(0)
    at_boundary = pc.equal(prev_words, NO_WORD).to_numpy(zero_copy_only=False)
    prev_word_ids = np.where(
        at_boundary, ~np.arange(len(prev_words)), prev_words.dictionary_encode().indices
    )

    lengths = np.zeros(len(suffixes), np.int32)
    sources = np.zeros(len(suffixes), np.int64)
    for nodes in iter_internal_nodes(
        compute_lcp_array(suffixes["suffix"].chunk(0)), min_words
    ):
        node, offset = expand_group_indices(nodes.sizes)
        leaf = nodes.first[node] + offset
        starts = counts_to_offsets(nodes.sizes)[:-1]
        is_maximal = np.logical_or.reduceat(
            prev_word_ids[leaf] != prev_word_ids[nodes.first][node], starts
        )
        min_ordinal = np.minimum.reduceat(ordinals[leaf], starts)[node]
        is_repeat = is_maximal[node] & (ordinals[leaf] > min_ordinal)
        lengths[leaf[is_repeat]], sources[leaf[is_repeat]] = (
            nodes.depth,
            min_ordinal[is_repeat],
        )
    result = suffixes.drop_columns(["suffix", "before"])
    result = result.append_column("length", [lengths]).append_column(
        "source", [sources]
    )
    return result.filter(lengths > 0)
