"""Sparse matrix operations on flat NumPy arrays, for use within a single task."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of elements in the dense buffer used to look up values for a chunk of rows.
_MAX_LOOKUP_SIZE = 2**22


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))


def cumcount(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    result = np.empty(len(keys), np.int64)
    result[order] = np.arange(len(keys)) - np.repeat(
        starts, np.diff(starts, append=len(keys))
    )
    return result


@dataclass
class SparseRows:
    """CSR-style sparse matrix. `lengths` counts each row's entries in `columns` and `values`."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __post_init__(self) -> None:
        self.starts = np.cumsum(self.lengths) - self.lengths

    @classmethod
    def from_lists(cls, keys: pa.ListArray, values: pa.ListArray) -> "SparseRows":
        """Build a matrix with one column per distinct key."""
        encoded = pc.dictionary_encode(keys.flatten())
        lengths = keys.value_lengths().to_numpy().astype(np.int64)
        width = len(encoded.dictionary)
        return cls(
            lengths, encoded.indices.to_numpy(), values.flatten().to_numpy(), width
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the given per-entry values by row."""
        return np.bincount(self.rows(), values, len(self.lengths)).astype(float)

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.lengths[rows]
        entry_idx = np.repeat(
            self.starts[rows] - (np.cumsum(lengths) - lengths), lengths
        )
        entry_idx += np.arange(len(entry_idx))
        return SparseRows(
            lengths, self.columns[entry_idx], self.values[entry_idx], self.width
        )

    def select(self, mask: np.ndarray) -> "SparseRows":
        """Select and reindex the columns where `mask` is true."""
        entry_idx = np.flatnonzero(mask.take(self.columns))
        columns = (np.cumsum(mask) - 1).take(self.columns[entry_idx])
        lengths = np.diff(
            np.searchsorted(entry_idx, self.starts), append=len(entry_idx)
        )
        return SparseRows(
            lengths, columns, self.values[entry_idx], np.count_nonzero(mask)
        )

    def transposed(self) -> "SparseRows":
        order = np.argsort(self.columns * len(self.lengths) + self.rows())
        lengths = np.bincount(self.columns, minlength=self.width)
        return SparseRows(
            lengths, self.rows()[order], self.values[order], len(self.lengths)
        )

    def dense(self) -> np.ndarray:
        result = np.zeros((len(self.lengths), self.width))
        result[self.rows(), self.columns] = self.values
        return result

    def times(self, other: "SparseRows") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matrix product in COO format: (rows, columns, values)."""
        matched = other.take(self.columns)
        bits = int(other.width).bit_length()
        keys = np.repeat(self.rows() << bits, matched.lengths) | matched.columns
        keys, sums = _sum_by_key(
            keys, np.repeat(self.values, matched.lengths) * matched.values
        )
        return keys >> bits, keys & (2**bits - 1), sums

    def dots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row pair. Equal `left` indices must be contiguous."""
        starts = find_run_starts(left)
        lookup = self._blank_table
        bounds = np.append(starts, len(left))
        dots = np.empty(len(left))
        chunk_size = len(lookup) // max(self.width, 1)
        for start in range(0, len(starts), chunk_size):
            edges = bounds[start : start + chunk_size + 1]
            left_rows = self.take(left[edges[:-1]])
            right_rows = self.take(right[edges[0] : edges[-1]])
            flat_idx = left_rows.rows() * self.width + left_rows.columns
            lookup[flat_idx] = left_rows.values
            offsets = np.repeat(np.arange(len(edges) - 1) * self.width, np.diff(edges))
            left_values = lookup.take(
                np.repeat(offsets, right_rows.lengths) + right_rows.columns
            )
            dots[edges[0] : edges[-1]] = right_rows.totals(
                left_values * right_rows.values
            )
            lookup[flat_idx] = 0
        return dots

    def squared_differences(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the squared Euclidean distance of each row pair from per-column differences."""
        sides = self.take(left), self.take(right)
        flat_idx = np.concatenate(
            [side.rows() * self.width + side.columns for side in sides]
        )
        signed_values = np.concatenate([sides[0].values, -sides[1].values])
        flat_idx, inverse = np.unique(flat_idx, return_inverse=True)
        return np.bincount(
            flat_idx // self.width, np.bincount(inverse, signed_values) ** 2, len(left)
        )

    @cached_property
    def _blank_table(self) -> np.ndarray:
        """Zeroed scratch buffer that `dots` fills and resets, which is cheaper than reallocating."""
        return np.zeros(max(_MAX_LOOKUP_SIZE, self.width))


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their summed values. Keys must be small and non-negative."""
    if keys.max(initial=0) < 4 * len(keys):
        sums = np.bincount(keys, values)
        distinct_keys = np.flatnonzero(sums != 0)
        return distinct_keys, sums[distinct_keys]
    # Pack key and position into one integer: a direct sort is much faster than argsort.
    bits = len(keys).bit_length()
    packed = np.sort(keys << bits | np.arange(len(keys)))
    starts = find_run_starts(packed >> bits)
    return packed[starts] >> bits, np.add.reduceat(
        values[packed & (2**bits - 1)], starts
    )
