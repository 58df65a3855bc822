"""Cross-document substring deduplication using prefix-partitioned suffix trees.

The full word-level suffix tree is never built. As in ERa (Mansour, Allam, Skiadopoulos and Kalnis,
2011), prefixes are counted and the frequent ones extended until each prefix's subtree fits in
memory. Subtrees are then packed into groups, and a task builds one group at a time and extracts
the maximal repeats from its deep nodes. The trees compare actual words rather than hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gamekin.llm.documents import DOC_KEY, ordinal_to_doc_id, select_keyed_texts
from gamekin.llm.phrases import find_shared_phrases
from gamekin.llm.suffix_tree import NO_WORD, find_maximal_repeats
from gamekin.llm.words import (
    GOLDEN_GAMMA,
    CHUNK_BYTES,
    Words,
    counts_to_offsets,
    expand_group_indices,
    pieces,
    find_run_starts,
    mix64,
)
from gamekin.operators.skew import join_skewed
from gamekin.session import task_count
from gamekin.sources.workspace import materialize, stored

MIN_WORDS = 13
# Number of suffixes a task holds in memory at a time, at about 500 bytes each.
GROUP_SUFFIXES = 150_000
# Number of maximum-size subtrees that fill a group. Smaller subtrees give more balanced groups.
_SUBTREES_PER_GROUP = 2
# Groups are built in this many waves, so only one wave's suffixes are on disk at a time.
_TASK_WAVES = 2

_POSITION_SCHEMA = "ordinal bigint, text_hash bigint, start int"
_LEAF_COLUMNS = ["ordinal", "text_hash", "start", "before", "suffix", "source"]
_GROUP_SCHEMA = (
    "group int, ordinal array<bigint>, text_hash array<bigint>, start array<int>, "
    "before array<string>, suffix array<string>, source array<bigint>"
)


class FrequentPrefixes(NamedTuple):
    """Sorted hashes of the frequent prefixes of one length, with the earliest document for each."""

    hashes: np.ndarray
    sources: np.ndarray


class _Suffixes(NamedTuple):
    """Suffixes of a chunk of phrases, identified by `phrase` and `offset`, with prefix hashes."""

    words: Words
    phrase: np.ndarray
    offset: np.ndarray
    prefix: np.ndarray
    # Indices of the suffixes whose prefixes are frequent at every length counted so far.
    crowded: np.ndarray


def drop_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns each row's `doc_id`, `n_words`, `n_removed`, removed `spans` and remaining `text`.

    A word is removed if it is among `min_words` consecutive words that also occur in the original
    text of an earlier document. Repeats within a document are kept. A span has a zero-based `start`
    and a `length` in words, and `source_id`, an earlier document containing at least part of it.
    The remaining words are joined by single spaces. A null or empty text has no words and yields an
    empty text. Rows with the same `doc_id` are not deduplicated against each other, and a null
    `doc_id` sorts last.
    """
    if min_words < 2:
        raise ValueError("A passage has at least 2 words")
    texts = select_keyed_texts(docs)
    return (
        texts.join(
            _find_repeated_spans(texts, min_words, group_suffixes), DOC_KEY, "left"
        )
        .select(
            ordinal_to_doc_id().alias("doc_id"),
            coalesce("spans", array()).alias("spans"),
            "text",
        )
        .mapInArrow(
            _remove_spans,
            "doc_id bigint, n_words bigint, n_removed bigint, "
            "spans array<struct<start: int, length: int, source_id: bigint>>, text string",
        )
    )


def find_frequent_prefixes(
    phrases: DataFrame, min_words: int, max_suffixes: int
) -> list[FrequentPrefixes]:
    """Find the prefixes shared by more than `max_suffixes` suffixes, by length from one word up.

    Each pass counts only extensions of the previous pass's frequent prefixes. For each length, the
    driver collects less than one row per `max_suffixes` suffixes.
    """
    levels: list[FrequentPrefixes] = []
    while len(levels) < min_words:
        frequent = (
            phrases.mapInArrow(
                partial(_count_prefixes, min_words=min_words, levels=list(levels)),
                "prefix bigint, count bigint, source bigint",
            )
            .groupBy("prefix")
            .agg(F.sum("count").alias("count"), F.min("source").alias("source"))
            .where(F.col("count") > max_suffixes)
            .toArrow()
            .sort_by("prefix")
        )
        if not frequent:
            break
        levels.append(
            FrequentPrefixes(
                frequent["prefix"].to_numpy(), frequent["source"].to_numpy()
            )
        )
    return levels


@stored
def _find_repeated_spans(
    texts: DataFrame, min_words: int, group_suffixes: int
) -> DataFrame:
    phrases = _find_phrases_with_sources(texts, min_words)
    is_source = F.col("ordinal") == F.col("source")
    source_phrases = phrases.where(is_source)
    n_suffixes = (
        source_phrases.select(F.sum(F.col("length") - min_words + 1)).first()[0] or 0
    )
    n_groups = max(
        n_suffixes // group_suffixes + 1, task_count(texts.sparkSession), _TASK_WAVES
    )
    source_phrases = source_phrases.select(*DOC_KEY, "start", "phrase")
    levels = find_frequent_prefixes(
        source_phrases, min_words, group_suffixes // _SUBTREES_PER_GROUP
    )

    def find_repeats(group: pa.Table) -> pa.Table:
        return _find_group_repeats(group, min_words)

    repeats = phrases.where(~is_source).drop("phrase")
    for wave in range(_TASK_WAVES):
        groups = range(wave, n_groups, _TASK_WAVES)
        build_groups = partial(
            _group_suffixes, min_words=min_words, levels=levels, groups=groups
        )
        wave_repeats = materialize(
            source_phrases.mapInArrow(build_groups, _GROUP_SCHEMA)
            .repartitionById(len(groups), "group")
            .groupBy("group")
            .applyInArrow(
                find_repeats, f"{_POSITION_SCHEMA}, length int, source bigint"
            )
        )
        repeats = repeats.unionByName(wave_repeats)
    return _merge_spans(repeats)


@stored
def _find_phrases_with_sources(texts: DataFrame, min_words: int) -> DataFrame:
    """Return shared phrases with their `length` and earliest document (`source`).

    `phrase` is null except in the source document's rows.
    """
    digest = {"low": xxhash64("phrase"), "high": xxhash64(lit(1), "phrase")}
    phrases = materialize(
        find_shared_phrases(texts, min_words).withColumns(digest), "zstd"
    )
    sources = phrases.groupBy(*digest).agg(F.min("ordinal").alias("source"))
    source_phrase = when(F.col("ordinal") == F.col("source"), F.col("phrase"))
    return join_skewed(phrases, sources, list(digest)).select(
        *DOC_KEY, "start", "length", "source", source_phrase.alias("phrase")
    )


def _build_suffixes(
    chunk: pa.RecordBatch, min_words: int, levels: list[FrequentPrefixes]
) -> _Suffixes:
    """Assign each suffix of at least `min_words` words its shortest infrequent prefix."""
    words = Words.of(chunk["phrase"])
    phrase_idx, offset = expand_group_indices(words.counts - min_words + 1)
    hashes = words.hashes()
    first_word = words.bounds[phrase_idx] + offset
    prefix = hashes[first_word]
    frequent_idx = np.arange(len(first_word))
    for length, level in enumerate(levels, 1):
        keys = prefix[frequent_idx].view(np.int64)
        frequent_idx = frequent_idx[
            level.hashes.take(level.hashes.searchsorted(keys), mode="clip") == keys
        ]
        if length < min_words:
            prefix[frequent_idx] = mix64(
                prefix[frequent_idx] * GOLDEN_GAMMA
                + hashes[first_word[frequent_idx] + length]
            )
    return _Suffixes(words, phrase_idx, offset, prefix.view(np.int64), frequent_idx)


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], min_words: int, levels: list[FrequentPrefixes]
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches, "phrase"):
        _, phrase_idx, _, prefix, frequent_idx = _build_suffixes(
            chunk, min_words, levels
        )
        ordinal = chunk["ordinal"].take(phrase_idx[frequent_idx])
        counts = (
            pa.table({"prefix": prefix[frequent_idx], "ordinal": ordinal})
            .group_by("prefix", use_threads=False)
            .aggregate([("ordinal", "count"), ("ordinal", "min")])
        )
        yield from counts.rename_columns(["prefix", "count", "source"]).to_batches()


def _group_suffixes(
    batches: Iterator[pa.RecordBatch],
    min_words: int,
    levels: list[FrequentPrefixes],
    groups: range,
) -> Iterator[pa.RecordBatch]:
    """For each chunk of phrases, yield one row of leaves per group in `groups`, numbered from 0.

    A prefix that is still frequent at `min_words` words is itself a deep node, and the counting
    pass has already found its earliest document. Its leaves carry that `source` instead of the
    full suffix, and are spread across all groups.
    """
    for chunk in pieces(batches, "phrase", CHUNK_BYTES // 2):
        words, phrase_idx, offset, prefix, frequent_idx = _build_suffixes(
            chunk, min_words, levels
        )
        source = np.zeros(len(prefix), np.int64)
        is_resolved = np.zeros(len(prefix), bool)
        if len(levels) == min_words:
            source[frequent_idx] = levels[-1].sources[
                levels[-1].hashes.searchsorted(prefix[frequent_idx])
            ]
            is_resolved[frequent_idx], prefix[frequent_idx] = (
                True,
                prefix[frequent_idx] + frequent_idx,
            )
        at_boundary = (offset == 0) | np.roll(is_resolved, 1)

        group, wave = np.divmod((prefix % groups.stop).astype(np.int32), groups.step)
        order = np.flatnonzero(wave == groups.start)
        order = order[np.lexsort((prefix[order], group[order]))]
        phrase_idx, offset, is_resolved = (
            phrase_idx[order],
            offset[order],
            is_resolved[order],
        )
        first_word = words.bounds[phrase_idx] + offset
        stop = np.where(is_resolved, first_word + 1, words.bounds[phrase_idx + 1])
        leaf_cols = [
            *(chunk[name].take(phrase_idx) for name in DOC_KEY),
            (chunk["start"].to_numpy()[phrase_idx] + offset).astype(np.int32),
            pc.if_else(
                at_boundary[order],
                NO_WORD,
                words.passages(first_word - (offset > 0), first_word),
            ),
            words.passages(first_word, stop),
            pa.array(source[order], mask=~is_resolved),
        ]
        group_starts = find_run_starts(group[order])
        list_cols = [
            pa.ListArray.from_arrays(np.append(group_starts, len(order)), col)
            for col in leaf_cols
        ]
        yield pa.record_batch(
            [group[order[group_starts]], *list_cols], ["group", *_LEAF_COLUMNS]
        )


def _find_group_repeats(group: pa.Table, min_words: int) -> pa.Table:
    leaves = pa.table({name: pc.list_flatten(group[name]) for name in _LEAF_COLUMNS})
    resolved = leaves.select([*DOC_KEY, "start", "source"])
    resolved = resolved.filter(pc.greater(resolved["ordinal"], resolved["source"]))
    resolved = resolved.add_column(
        3, "length", [np.full(len(resolved), min_words, np.int32)]
    )
    return pa.concat_tables(
        [find_maximal_repeats(leaves.drop_columns("source"), min_words), resolved]
    )


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent repeats into sorted `spans`."""
    end = F.col("start") + F.col("length")
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct(
        F.min("start").alias("start"),
        (F.max(end) - F.min("start")).alias("length"),
        F.min("source").alias("source_id"),
    )
    return (
        repeats.distinct()
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("number", count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "number")
        .agg(span.alias("span"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        words = Words.of(chunk["text"])
        spans = chunk["spans"].flatten()
        row, _ = expand_group_indices(pc.list_value_length(chunk["spans"]).to_numpy())
        span_idx, offset = expand_group_indices(spans.field("length").to_numpy())
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[
            (words.bounds[row] + spans.field("start").to_numpy())[span_idx] + offset
        ] = False
        n_kept = np.diff(counts_to_offsets(keep_mask)[words.bounds])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - n_kept,
                "spans": chunk["spans"],
                "text": words.joined(np.flatnonzero(keep_mask), n_kept),
            }
        )
