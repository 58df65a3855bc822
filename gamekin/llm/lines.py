"""Exact and near-duplicate line removal, using built-in Spark functions.

Lines are compared at both character and word level. Two lines are within edit distance k only if
deleting at most k tokens from each makes them equal, so near duplicates are found by joining on
hashed deletion variants (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries",
2007). Exact deduplication runs first, so a line that occurs in a third of all documents generates
no more variants than any other.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    left,
    levenshtein,
    lit,
    octet_length,
    posexplode,
    replace,
    right,
    shiftright,
    signum,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from gamekin.llm.documents import (
    DOC_KEY,
    ordinal_to_doc_id,
    join_with_bloom_filter,
    select_keyed_texts,
    let,
    split_words,
)
from gamekin.operators.skew import join_skewed
from gamekin.session import settings_applied, task_count
from gamekin.sources.workspace import materialize, stored

MAX_EDITS = 1
# One edit can turn a shorter line into an unrelated one, such as "Yes." into "Yet.".
MIN_NEAR_CHARS = 20
# In a shorter line one word carries much of the meaning, as in "The shop is closed on Mondays."
MIN_NEAR_WORDS = 10

# Identifies a line by its position in the corpus. Earlier lines have smaller keys.
_LINE_KEY = [*DOC_KEY, "line_number"]
_HASHING_CONF = {
    # The JVM does not JIT-compile larger methods, so stop Spark from generating them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The intermediate tables are mostly hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}


class _TokenSpan(NamedTuple):
    """A span of `length` tokens at a 1-based `position`, flagged if it starts or ends the line."""

    position: Column
    length: Column
    is_first: bool
    is_last: bool


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
    min_near_words: int = MIN_NEAR_WORDS,
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence.

    Returns each row's `doc_id`, `n_lines`, the removed line counts `n_exact` and `n_near`, and the
    remaining `text`.

    Texts are split on line feeds. A line is removed if an earlier one, in the same or an earlier
    document, is identical or within `max_edits` character or word insertions, deletions or
    substitutions. Character matching applies if both lines have at least `min_near_chars`
    characters. Word matching applies if either has at least `min_near_words` words, and ignores
    whitespace differences. The earlier line counts even if it is itself removed. Blank lines are
    kept, so a null or empty text yields one line and an empty text. Duplicate rows get the same
    result, and distinct rows sharing a `doc_id` are ordered by text hash.
    """
    with settings_applied(docs.sparkSession, _HASHING_CONF):
        lines_to_remove = _find_lines_to_remove(
            select_keyed_texts(docs), max_edits, min_near_chars, min_near_words
        )
    lines = col("lines")

    def slice_retained_lines(stop: Column, index: Column) -> Column:
        start = coalesce(get("line_numbers", index - 1) + 1, lit(0))
        return F.slice(lines, start + 1, stop - start)

    retained_lines = flatten(
        transform(concat("line_numbers", array(size(lines))), slice_retained_lines)
    )
    text = when(isnull("line_numbers"), col("text")).otherwise(
        array_join(retained_lines, "\n")
    )
    return (
        select_keyed_texts(docs)
        .join(lines_to_remove, DOC_KEY, "left")
        .withColumn("lines", split("text", "\n"))
        .select(
            ordinal_to_doc_id().alias("doc_id"),
            size(lines).cast("bigint").alias("n_lines"),
            zeroifnull("n_exact").alias("n_exact"),
            zeroifnull("n_near").alias("n_near"),
            text.alias("text"),
        )
    )


def deletion_variants(
    lines: DataFrame, id_cols: list[str], token_array: Column, max_edits: int
) -> DataFrame:
    """Generate each line's `variant` hashes for up to `max_edits` deletions from `token_array`.

    `gaps` holds the positions in the variant where tokens were deleted. A text's hash is the XOR
    of its (token, position) hashes. A deletion shifts the remaining tokens by one, and a cumulative
    XOR gives the resulting change to the hash, so each variant takes constant time regardless of
    line length.
    """

    def hash_token(shift: int) -> Column:
        return xxhash64("token", col("at") - shift)

    line_window = Window.partitionBy(*id_cols).orderBy(desc("at"))
    suffix_window = line_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tokens = (
        lines.repartition(task_count(lines.sparkSession), *id_cols)
        .select(*id_cols, posexplode(token_array).alias("at", "token"))
        .withColumn("variant", bit_xor(hash_token(0)).over(full_window))
    )

    def compute_hash_delta(nth_deletion: int) -> Column:
        suffix_delta = bit_xor(
            hash_token(nth_deletion - 1).bitwiseXOR(hash_token(nth_deletion))
        ).over(suffix_window)
        return suffix_delta.bitwiseXOR(hash_token(nth_deletion))

    token_hashes = transform(token_array, lambda token, index: xxhash64(token, index))
    line_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    variants = lines.select(*id_cols, line_hash.alias("variant"), array().alias("gaps"))
    new_variants = tokens.select(
        *id_cols,
        col("variant").bitwiseXOR(compute_hash_delta(1)).alias("variant"),
        array("at").alias("gaps"),
    )
    for n_deleted in range(1, max_edits + 1):
        variants = variants.unionByName(new_variants)
        gap = (col("at") - n_deleted).alias("gap")
        new_variants = (
            new_variants.join(
                tokens.select(
                    *id_cols, gap, compute_hash_delta(n_deleted + 1).alias("change")
                ),
                id_cols,
            )
            .where(col("gap") >= array_max("gaps"))
            .select(
                *id_cols,
                col("variant").bitwiseXOR(col("change")).alias("variant"),
                concat("gaps", array("gap")).alias("gaps"),
            )
        )
    return variants


@stored
def _find_lines_to_remove(
    texts: DataFrame, max_edits: int, min_near_chars: int, min_near_words: int
) -> DataFrame:
    """Return the sorted `line_numbers` to remove, `n_exact` and `n_near` per affected document."""
    line_key = struct(*_LINE_KEY)
    lines = materialize(_hash_lines(texts, max_edits, min_near_chars, min_near_words))
    distinct_lines = materialize(
        lines.groupBy("low", "high").agg(
            F.min(line_key).alias("first"),
            F.count("*").alias("n_copies"),
            first("word_bytes").alias("word_bytes"),
            first("char_segments").alias("char_segments"),
            first("word_segments").alias("word_segments"),
        )
    )
    duplicate_hashes = distinct_lines.where(col("n_copies") > 1).select(
        "low", "high", "first"
    )
    exact_duplicates = join_with_bloom_filter(
        lines, duplicate_hashes, ["low", "high"]
    ).where(line_key > col("first"))
    candidates = _find_candidate_lines(
        distinct_lines, texts, max_edits, min_near_chars, min_near_words
    )
    near_duplicates = _find_near_duplicate_lines(candidates, max_edits, min_near_words)
    return (
        exact_duplicates.select(*_LINE_KEY, lit(True).alias("is_exact"))
        .unionByName(near_duplicates.withColumn("is_exact", lit(False)))
        .distinct()
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list("line_number")).alias("line_numbers"),
            count_if("is_exact").alias("n_exact"),
            count_if(~col("is_exact")).alias("n_near"),
        )
    )


def _hash_lines(
    texts: DataFrame, max_edits: int, min_near_chars: int, min_near_words: int
) -> DataFrame:
    """Return the key, content hashes and segment hashes of each non-blank line.

    A single character edit affects at most one word of the line with fewer words. In that case,
    lines long enough for word matching share a word segment and need no character segments.
    """
    line, normalized, n_chars, n_words = map(
        col, ["line", "spaced", "n_chars", "n_words"]
    )
    word_bytes = octet_length(replace(normalized, lit(" ")))
    needs_char_segments = (n_words < min_near_words) | lit(max_edits > 1)
    word_segments = _hash_segments(n_words, _slice_words, max_edits)
    return (
        texts.select(
            *DOC_KEY, posexplode(split("text", "\n")).alias("line_number", "line")
        )
        .where((line >= "!") | line.rlike(r"\S"))
        .withColumn("spaced", _normalize_whitespace(line))
        .withColumn("word_bytes", word_bytes)
        .withColumn("n_words", octet_length(normalized) - col("word_bytes") + 1)
        .withColumn("n_chars", when(needs_char_segments, F.length(line)))
        .transform(_split_into_halves)
        .select(
            *_LINE_KEY,
            "word_bytes",
            xxhash64(line).alias("low"),
            xxhash64(lit(1), line).alias("high"),
            when(n_chars >= min_near_chars, _hash_char_segments(max_edits)).alias(
                "char_segments"
            ),
            when(n_words >= min_near_words - max_edits, word_segments).alias(
                "word_segments"
            ),
        )
    )


def _normalize_whitespace(line: Column) -> Column:
    """Trim and collapse whitespace. Most lines are already single-spaced and skip the split."""
    whitespace_checks = [
        line.contains(separator) for separator in ("  ", "\t", "\v", "\f", "\r")
    ]
    normalized = array_join(split_words(line), " ")
    return when(reduce(or_, whitespace_checks), normalized).otherwise(trim(line))


def _hash_char_segments(max_edits: int) -> Column:
    """Apply `_hash_segments` to the characters of `line`, whose length is `n_chars`."""
    n_chars = col("n_chars")
    return _hash_segments(
        n_chars, partial(_slice_chars, col("line"), n_chars), max_edits
    )


def _slice_chars(line: Column, n_chars: Column, run: _TokenSpan) -> Column:
    """Return a character span as bytes. ASCII lines are sliced by byte offset to avoid a scan."""
    byte_slice = line.cast("binary").substr(run.position, run.length)
    char_slice = line.substr(run.position, run.length).cast("binary")
    return when(n_chars == octet_length(line), byte_slice).otherwise(char_slice)


def _take_words(text: Column, count: Column) -> Column:
    """Return the first `count` words of single-spaced text, or the last if `count` is negative."""
    return call_function("substring_index", text, lit(" "), count)


def _split_into_halves(lines: DataFrame) -> DataFrame:
    """Split each `spaced` line into its first `n_front` words (`front`) and the rest (`back`)."""
    normalized = col("spaced")
    n_front = col("n_front")
    back = substr(
        normalized.cast("binary"), octet_length("front") + (n_front > 0).cast("int") + 1
    )
    return (
        lines.withColumn("n_front", shiftright("n_words", 1))
        .withColumn("front", _take_words(normalized, n_front))
        .withColumn("back", back.cast("string"))
    )


def _slice_words(run: _TokenSpan) -> Column:
    """Return a word span as bytes. Counting words is slow, so scan from the line's midpoint."""
    n_bytes = octet_length("spaced")

    def get_byte_offset(position: Column) -> Column:
        word_offset = position - 1 - col("n_front")
        half = when(word_offset < 0, col("front")).otherwise(col("back"))
        skipped_bytes = octet_length(_take_words(half, word_offset)) + 1
        return (
            n_bytes
            - octet_length("back")
            + signum(word_offset).cast("int") * skipped_bytes
        )

    start = lit(0) if run.is_first else get_byte_offset(run.position)
    stop = n_bytes if run.is_last else get_byte_offset(run.position + run.length) - 1
    return col("spaced").cast("binary").substr(start + 1, stop - start)


def _hash_segments(
    n_tokens: Column, slice_tokens: Callable[[_TokenSpan], Column], max_edits: int
) -> Column:
    """Return segment hashes such that any two lines within `max_edits` share at least one.

    If the shorter line is split into `max_edits` + 1 segments, one is unedited and occurs at nearly
    the same position in the longer line (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    `slice_tokens` extracts a token span. Hashes that treat this line as the shorter one come first.
    """

    def hash_segment(length_diff: int, index: int, shift: int) -> Column:
        shorter_length = greatest(n_tokens.cast("bigint") - length_diff, lit(0))
        start, stop = (
            (shorter_length * n / (max_edits + 1)).cast("int")
            for n in (index, index + 1)
        )
        position = greatest(start + shift + 1, lit(1))
        span = _TokenSpan(
            position, stop - start, is_first=index == 0, is_last=index == max_edits
        )
        return xxhash64(shorter_length, lit(index), slice_tokens(span))

    edit_range = range(max_edits + 1)
    return array(
        *(
            hash_segment(length_diff, index, shift)
            for length_diff in edit_range
            for index in edit_range
            for shift in range(-index, index + 1)
            if abs(length_diff - shift) <= max_edits - index
        )
    )


def _find_candidate_lines(
    distinct_lines: DataFrame,
    texts: DataFrame,
    max_edits: int,
    min_near_chars: int,
    min_near_words: int,
) -> DataFrame:
    """Return the earliest key and the `line` of each distinct line that may have a near duplicate.

    `by_words` selects word or character matching. A line that is a candidate for both appears twice.
    """

    def explode_segments(column: str, of_words: bool) -> DataFrame:
        hashes = array_distinct(column) if max_edits > 1 else column
        segment = posexplode(hashes).alias("at", "segment")
        is_word_segment = lit(of_words)
        return distinct_lines.select(
            "first.*", "word_bytes", is_word_segment.alias("of_words"), segment
        )

    segments = explode_segments("char_segments", False).unionByName(
        explode_segments("word_segments", True)
    )
    # A character edit is also a single word edit, which takes far fewer variants to find, unless
    # it splits a word. In that case the line with more words has no more word bytes than the other.
    is_longer = col("at") > max_edits
    word_bytes = col("word_bytes")
    may_split = F.min(when(is_longer, word_bytes)) <= F.max(
        when(~is_longer, word_bytes)
    )
    may_split = (may_split & lit(max_edits == 1)).alias("may_split")
    match_modes = when(col("of_words") & col("may_split"), lit([True, False]))
    candidates_by_doc = materialize(
        _keep_duplicate_keys(segments, "segment", may_split)
        .withColumn("by_words", explode(match_modes.otherwise(array("of_words"))))
        .groupBy(*DOC_KEY)
        .agg(collect_set(struct("line_number", "by_words")).alias("picks"))
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "picks",
            lambda candidate: candidate.withField("line", lines[candidate.line_number]),
        )

    lines = inline(let(split("text", "\n"), attach_line_text))
    candidates = materialize(
        join_with_bloom_filter(texts, candidates_by_doc, DOC_KEY)
        .select(*DOC_KEY, lines)
        .distinct()
    )
    char_candidates = candidates.where(
        ~col("by_words") & (F.length("line") >= min_near_chars)
    )
    return candidates.where("by_words").unionByName(
        _filter_shared_char_segments(char_candidates, max_edits)
    )


def _filter_shared_char_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """Keep the distinct `lines` that share a character segment with another line."""
    segment = explode(array_distinct(_hash_char_segments(max_edits))).alias("segment")
    segments = lines.withColumn("n_chars", F.length("line")).select(*_LINE_KEY, segment)
    return materialize(
        lines.join(_keep_duplicate_keys(segments, "segment"), _LINE_KEY, "left_semi")
    )


def _keep_duplicate_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Keep rows whose `key` occurs more than once, and attach the per-key `aggregates`.

    Rows with a hot key are not concentrated in a single task.
    """
    key_stats = df.groupBy(key).agg((F.count("*") > 1).alias("is_shared"), *aggregates)
    return join_with_bloom_filter(
        df, materialize(key_stats.where("is_shared").drop("is_shared")), [key]
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_near_words: int
) -> DataFrame:
    """Return the keys of the distinct `lines` that are within `max_edits` of an earlier line."""
    line = col("line")
    other_line = col("other_line")
    by_words = col("by_words")
    token_array = when(by_words, split_words(line)).otherwise(split(line, ""))
    # A line n words short of `min_near_words` can only match lines at least n words longer.
    n_missing_words = when(
        by_words, min_near_words - size(split_words(line))
    ).otherwise(0)
    is_long_enough = greatest(col("n_other") - col("n_own"), lit(0)) >= col("n_lacking")
    id_cols = [*_LINE_KEY, "by_words", "n_lacking"]
    variants = materialize(
        deletion_variants(
            lines.withColumn("n_lacking", n_missing_words),
            id_cols,
            token_array,
            max_edits,
        )
    )
    # Variants can be skewed: any number of lines may share one, e.g. a form with a name filled in.
    line_key = struct(*_LINE_KEY).alias("place")
    join_keys = ["by_words", "variant", "n_own", "n_other", "common"]
    keyed_variants = materialize(
        _keep_duplicate_keys(variants, "variant")
        .select("*", inline(_compatible_gap_patterns(max_edits)))
        .where(is_long_enough)
        .select(line_key, "gaps", *join_keys)
    )
    earliest_per_key = (
        keyed_variants.groupBy(*join_keys)
        .agg(F.min(struct("place", "gaps")).alias("other"))
        .toDF("by_words", "variant", "n_other", "n_own", "common", "other")
    )
    match = struct("other.place", "gaps", col("other.gaps").alias("other_gaps"))
    other_key = col("match.place").alias("other")
    pairs = (
        join_skewed(keyed_variants, earliest_per_key, join_keys)
        .where(col("other.place") < col("place"))
        .groupBy("place", "by_words")
        .agg(F.min(match).alias("match"))
        .select("place", "by_words", other_key, "match.gaps", "match.other_gaps")
    )
    texts = lines.select(line_key, "by_words", "line")
    is_word_match = _get_variant_words(line, "gaps") == _get_variant_words(
        other_line, "other_gaps"
    )
    is_char_match = _is_within_edit_distance(
        line, other_line, concat("gaps", "other_gaps"), max_edits
    )
    return (
        pairs.join(texts, ["place", "by_words"])
        .join(texts.toDF("other", "by_words", "other_line"), ["other", "by_words"])
        .where(when(by_words, is_word_match).otherwise(is_char_match))
        .select("place.*")
    )


def _compatible_gap_patterns(max_edits: int) -> Column:
    """List the gap patterns within `max_edits` of this row's `gaps`, given the same variant.

    A gap shared by both lines is one substitution, and any other gap is one edit. Lines with
    `n_own` and `n_other` gaps therefore match if they have enough gaps in `common`. All lines with
    the same pattern are equivalent matches, so only the earliest needs to be checked.
    """
    gaps, patterns_expr = col("gaps"), lit(None)
    for n_own in range(max_edits + 1):
        patterns = [
            struct(
                lit(n_own).alias("n_own"),
                lit(n_other).alias("n_other"),
                xxhash64(lit(0), *(gaps[index] for index in shared_indices)).alias(
                    "common"
                ),
            )
            for n_other in range(max_edits + 1)
            for shared_indices in combinations(
                range(n_own), max(n_own + n_other - max_edits, 0)
            )
        ]
        patterns_expr = when(size(gaps) == n_own, array(*patterns)).otherwise(
            patterns_expr
        )
    return patterns_expr


def _is_within_edit_distance(
    line: Column, other_line: Column, gaps: Column, max_edits: int
) -> Column:
    """Check the edit distance. Levenshtein is quadratic, so compare prefix and suffix separately."""
    prefix_length = array_min(gaps)
    shorter_length = least(F.length(line), F.length(other_line))
    suffix_length = greatest(shorter_length - array_max(gaps) - max_edits, lit(0))
    middles = [
        text.substr(prefix_length + 1, F.length(text) - prefix_length - suffix_length)
        for text in (line, other_line)
    ]
    return (
        (left(line, prefix_length) == left(other_line, prefix_length))
        & (right(line, suffix_length) == right(other_line, suffix_length))
        & (levenshtein(*middles, max_edits) >= 0)
    )


def _get_variant_words(line: Column, gaps_col: str) -> Column:
    """Return the words of the variant given by `gaps_col`, used to rule out hash collisions."""
    deleted_indices = transform(gaps_col, lambda gap, n_prior_gaps: gap + n_prior_gaps)
    return F.filter(
        split_words(line), lambda _, index: ~array_contains(deleted_indices, index)
    )
