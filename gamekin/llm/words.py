"""Vectorized tokenization and word hashing for Arrow batches of text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays use about 20 times as much memory.
CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, to limit the row count in chunks of short texts.
_ROW_BYTES = 512

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty chunks with about `n_bytes` in `column`."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // n_bytes)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` words starting at each word, zero-padding past the end."""
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    hashes = word_hashes.copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    return mix64(hashes)


class Words(NamedTuple):
    """Words delimited by ASCII whitespace, indexed consecutively across a batch of texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Index of each text's first word, followed by the total word count.
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize `texts`, which must not contain nulls."""
        empty, separator = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()), empty, separator
        )
        offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(texts) + 1)
        data = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
        is_space = (data == 32) | ((data >= 9) & (data <= 13))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(n_remaining, 8)).astype(np.uint64)
            return mix64(
                (uint64_view[starts] << unused_bits)
                + n_remaining.astype(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_group_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[word_idx]
        offsets = 8 * block_idx + 8
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def passages(self, start_idx: np.ndarray, stop_idx: np.ndarray) -> pa.Array:
        """Extract the text of each word range from `start_idx` to `stop_idx` (exclusive)."""
        starts = self.starts[start_idx]
        lengths = np.where(stop_idx > start_idx, self.ends[stop_idx - 1] - starts, 0)
        data = (
            pa.LargeListViewArray.from_arrays(starts, lengths, self.data)
            .flatten()
            .to_numpy()
        )
        buffers = map(pa.py_buffer, (counts_to_offsets(lengths), data))
        return pa.LargeStringArray.from_buffers(len(start_idx), *buffers).cast(
            pa.string()
        )

    def joined(self, word_idx: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at `word_idx` with single spaces into texts of `counts` words each."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        lists = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts), words_and_gaps.take(2 * word_idx)
        )
        return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )
