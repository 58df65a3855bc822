"""Find candidate duplicate passages in a corpus and split them into short overlapping phrases.

Most suffixes diverge from all others within a few words and would only be shallow leaves of the
suffix tree. A 32-bit fingerprint prefilter discards them for about seven shuffled bytes each. It
allows a few false positives, but never drops a suffix that starts a repeat.

The remaining text is split at content-defined boundaries, as in prefix-free parsing (Boucher et
al., 2019). Copies of a passage thus produce identical phrases, and the tree needs only one of each.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from gamekin.llm.documents import DOC_KEY, join_with_bloom_filter
from gamekin.llm.words import (
    Words,
    counts_to_offsets,
    expand_group_indices,
    pieces,
    find_run_starts,
    mix64,
    hash_windows,
)
from gamekin.session import task_count
from gamekin.sources.workspace import materialize

# Bytes of input text per bucket. A task sorts one bucket's fingerprints at a time.
BUCKET_BYTES = 6 << 20
# Mean and maximum number of windows per phrase.
_MEAN_WINDOWS, _MAX_WINDOWS = 8, 32
# Sentinel fingerprint for a window that is already known to be a duplicate.
_KNOWN = 0
_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("ordinal_step", "<i8"), ("start", "<i4")]
)
_PACKED_SCHEMA = "bucket bigint, packed binary"


class _Windows(NamedTuple):
    """Parallel arrays of each window's fingerprint, document ordinal and starting word offset."""

    fingerprint: np.ndarray
    ordinal: np.ndarray
    start: np.ndarray


def find_shared_phrases(
    texts: DataFrame, width: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each candidate `phrase` with its `DOC_KEY`, and its `start` and `length` in words.

    Every window of `width` words that is duplicated in the corpus lies in exactly one phrase.
    """
    n_bytes = texts.select(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_buckets = max(n_bytes // bucket_bytes, 2 * task_count(texts.sparkSession))
    fingerprint_batches = partial(
        _fingerprint_windows, width=width, n_buckets=n_buckets
    )

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        return pa.table(_find_duplicate_windows(_unpack_windows(bucket), n_buckets))

    duplicate_starts = materialize(
        texts.select("ordinal", "text")
        .mapInArrow(fingerprint_batches, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_duplicates, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_group_by_document, "ordinal bigint, starts array<int>")
    )
    return join_with_bloom_filter(texts, duplicate_starts, ["ordinal"]).mapInArrow(
        partial(_extract_phrases, width=width),
        "ordinal bigint, text_hash bigint, start int, length int, phrase string",
    )


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        words = Words.of(chunk["text"])
        row, start = expand_group_indices(np.maximum(words.counts - width + 1, 0))
        hashes = hash_windows(words.hashes(), width)[words.bounds[row] + start]
        ordinal = chunk["ordinal"].to_numpy()[row]
        fingerprint = hashes.astype(np.uint32)
        bucket = (hashes >> 32).astype(np.uint32)

        # Two copies suffice to detect a duplicate. Flag the rest and spread them to avoid skew.
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        excess = order[1:-1][sorted_hashes[:-2] == sorted_hashes[2:]]
        fingerprint[excess], bucket[excess] = _KNOWN, ordinal[excess] + row[excess]
        yield _pack_windows(_Windows(fingerprint, ordinal, start), bucket, n_buckets)


def _find_duplicate_windows(windows: _Windows, n_buckets: int) -> pa.RecordBatch:
    """Return a bucket's windows with a duplicate or `_KNOWN` fingerprint, bucketed by document."""
    sort_keys = windows.fingerprint.astype(np.int64) << 32 | np.arange(
        len(windows.start)
    )
    sort_keys.sort()
    fingerprint = sort_keys >> 32
    equals_next = np.append(fingerprint[1:] == fingerprint[:-1], False)
    dup_idx = np.sort(
        sort_keys[equals_next | np.roll(equals_next, 1) | (fingerprint == _KNOWN)]
        & 0xFFFFFFFF
    )
    ordinal, start = map(
        np.asarray,
        _deduplicate_positions(windows.ordinal[dup_idx], windows.start[dup_idx]),
    )
    duplicates = _Windows(np.full(len(start), _KNOWN), ordinal, start)
    return _pack_windows(duplicates, mix64(ordinal.view(np.uint64)), n_buckets)


def _group_by_document(bucket: pa.Table) -> pa.Table:
    _, ordinal, start = _unpack_windows(bucket)
    by_document = _deduplicate_positions(ordinal, start).group_by(
        "ordinal", use_threads=False
    )
    return by_document.aggregate([("start", "list")]).rename_columns(
        ["ordinal", "starts"]
    )


def _deduplicate_positions(ordinal: np.ndarray, start: np.ndarray) -> pa.Table:
    """Return the distinct (`ordinal`, `start`) pairs, since several rows can share a document id."""
    positions = pa.table({"ordinal": ordinal, "start": start})
    return positions.group_by(positions.column_names, use_threads=False).aggregate([])


def _pack_windows(
    windows: _Windows, bucket_key: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Serialize windows to one row per bucket, byte-transposed so the shuffle compresses zeros."""
    bucket = (bucket_key % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket, kind="stable")
    bucket_starts = find_run_starts(bucket[order])
    ordinal = windows.ordinal[order]
    entries = np.empty(len(order), _ENTRY_DTYPE)
    entries["fingerprint"], entries["start"] = (
        windows.fingerprint[order],
        windows.start[order],
    )
    entries["ordinal_step"] = np.diff(ordinal, prepend=0)
    entries["ordinal_step"][bucket_starts] = ordinal[bucket_starts]
    parts = np.split(
        entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize), bucket_starts
    )[1:]
    packed = pa.array([part.tobytes("F") for part in parts], pa.binary())
    return pa.record_batch(
        {"bucket": bucket[order[bucket_starts]].astype(np.int64), "packed": packed}
    )


def _unpack_windows(bucket: pa.Table) -> _Windows:
    parts = [
        np.frombuffer(packed.as_buffer(), np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
        for packed in bucket["packed"]
    ]
    entries = np.hstack(parts).T.copy().view(_ENTRY_DTYPE).ravel()
    sizes = np.array([part.shape[1] for part in parts])
    prefix_sums = counts_to_offsets(entries["ordinal_step"])
    ordinal = prefix_sums[1:] - np.repeat(
        prefix_sums[counts_to_offsets(sizes)[:-1]], sizes
    )
    return _Windows(entries["fingerprint"], ordinal, entries["start"])


def _extract_phrases(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        words = Words.of(chunk["text"])
        row, _ = expand_group_indices(pc.list_value_length(chunk["starts"]).to_numpy())
        start = chunk["starts"].flatten().to_numpy()
        # Drop out-of-range starts, which can come from a longer text with the same id.
        windows = np.sort(
            (words.bounds[row] + start)[start + width <= words.counts[row]]
        )

        is_trigger = hash_windows(words.hashes(), width)[windows] % _MEAN_WINDOWS == 0
        boundaries = np.flatnonzero(is_trigger | (np.diff(windows, prepend=-2) > 1))
        _, offset = expand_group_indices(np.diff(boundaries, append=len(windows)))
        boundaries = np.flatnonzero(offset % _MAX_WINDOWS == 0)
        first_word = windows[boundaries]
        n_words = np.diff(boundaries, append=len(windows)) + width - 1

        row = np.searchsorted(words.bounds, first_word, "right") - 1
        phrase_idx, offset = expand_group_indices(n_words)
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row) for name in DOC_KEY},
                "start": (first_word - words.bounds[row]).astype(np.int32),
                "length": n_words.astype(np.int32),
                "phrase": words.joined(first_word[phrase_idx] + offset, n_words),
            }
        )
