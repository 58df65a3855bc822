"""Quality rules, applied as a short-circuit cascade using built-in Spark functions.

A document is rejected if it fails any rule, so rule order affects the cost but never the result.
Each rule is profiled on a sample, and those with the most rejections per second run first.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gamekin.llm.documents import (
    bounded_sample,
    indices,
    let,
    text_or_empty,
    split_words,
)
from gamekin.sources.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SAMPLE_ROWS = 1_000
_SAMPLE_BYTES = 16 << 20
# Timings below this floor are measurement noise.
_MIN_SECONDS = 0.002


class Rule(NamedTuple):
    """A quality rule. `rejects` takes a text and its word array; a null result counts as a pass."""

    name: str
    rejects: Callable[[Column, Column], Column]


class CascadeStep(NamedTuple):
    """A rule, its runtime on the sample, and its rejection rate among the rows that reach it."""

    rule: Rule
    seconds: float
    rejected_share: float


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points that match the regex character class `[char_class]`."""
    return F.length(regexp_replace(text, f"[^{char_class}]+", "")).cast("bigint")


def count_word_characters(words: Column) -> Column:
    return F.length(array_join(words, "")).cast("bigint")


def symbols(text: Column) -> Column:
    return count_characters(text, "#*$%&|<>")


def get_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def find_duplicate_lines(lines: Column) -> Column:
    """Return the lines that duplicate an earlier line, in sorted order."""
    return let(
        sort_array(lines),
        lambda sorted_lines: F.filter(
            sorted_lines, lambda line, i: line == get(sorted_lines, i - 1)
        ),
    )


def count_repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by windows of `width` words that occur more than once in the text.

    A cheap hash check rules out most texts. For the rest, the windows themselves are sorted and
    compared. Each is encoded as its words and start offset, delimited by a tab (never in a word).
    """

    def encode_window(start: Column) -> Column:
        return concat_ws("\t", concat_ws(" ", F.slice(words, start + 1, width)), start)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def keep_duplicates(windows: Column) -> Column:
            def is_duplicate(_: Column, i: Column) -> Column:
                previous, current, following = (
                    get(windows, i + offset) for offset in (-1, 0, 1)
                )
                return (current == previous) | (current == following)

            return F.filter(sorted_entries, is_duplicate)

        duplicates = let(
            transform(sorted_entries, lambda x: substring_index(x, "\t", 1)),
            keep_duplicates,
        )
        starts = transform(
            duplicates, lambda x: substring_index(x, "\t", -1).cast("int")
        )
        return sort_array(starts)

    def count_covered_words(starts: Column) -> Column:
        # `least` ignores the null after the last start, so the last window counts in full.
        lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(width))
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    sorted_entries = sort_array(
        transform(indices(size(words) - width + 1), encode_window)
    )
    count = let(let(sorted_entries, find_duplicate_starts), count_covered_words)
    has_repeats = (
        size(array_distinct(_hash_windows(words, width))) <= size(words) - width
    )
    return when(has_repeats, count).otherwise(0).cast("bigint")


def _hash_windows(words: Column, width: int) -> Column:
    """Hash each window by combining the hashes of its halves, in about log2(`width`) passes."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    step = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = greatest(size(half_hashes) - step, lit(0))
        left, right = (
            F.slice(half_hashes, start, n_windows) for start in (1, step + 1)
        )
        return zip_with(
            left, right, lambda a, b: shiftleft(a, width - step).bitwiseXOR(b)
        )

    return let(_hash_windows(words, width - step), combine_halves)


def _exceeds_repeat_limit(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words.cast("bigint")


def _has_abnormal_word_length(text: Column, words: Column) -> Column:
    mean_length = try_divide(count_word_characters(words), size(words))
    return let(mean_length, lambda length: ~length.between(2, 15))


def _has_excess_adjacent_repeats(text: Column, words: Column) -> Column:
    adjacent_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
    return size(adjacent_repeats) > 0.3 * size(words)


def _has_excess_duplicate_lines(text: Column, words: Column) -> Column:
    return count_word_characters(
        find_duplicate_lines(get_nonblank_lines(text))
    ) > 0.3 * F.length(text)


def _has_excess_truncated_lines(text: Column, words: Column) -> Column:
    n_truncated = regexp_count(text, lit(r"(?m)[.…]$(?<=\.\.\.|…)"))
    return let(
        n_truncated, lambda n: (n > 2) & (n > 0.3 * size(get_nonblank_lines(text)))
    )


BASE_RULES = (
    Rule("too few words", lambda text, words: size(words) < MIN_WORDS),
    Rule(
        "repeats",
        lambda text, words: _exceeds_repeat_limit(
            count_repeated_words(words), size(words)
        ),
    ),
)
STYLE_RULES = (
    Rule("symbols", lambda text, words: symbols(text) > 0.1 * size(words)),
    Rule(
        "capitals",
        lambda text, words: count_characters(text, r"\p{Lu}") > 0.3 * F.length(text),
    ),
    Rule(
        "digits",
        lambda text, words: count_characters(text, "0-9") > 0.3 * F.length(text),
    ),
    Rule("word length", _has_abnormal_word_length),
    Rule("stutter", _has_excess_adjacent_repeats),
    Rule("duplicate lines", _has_excess_duplicate_lines),
    Rule("teasers", _has_excess_truncated_lines),
    Rule("placeholder", lambda text, words: text.rlike("(?i)lorem ipsum")),
)
RULES = BASE_RULES + STYLE_RULES


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Order the rules by their cost and selectivity, estimated on at most `sample_rows` rows."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = bounded_sample(texts, docs.count(), "text", sample_rows, _SAMPLE_BYTES)
    with temporary_tables():
        sample = materialize(
            sample.select(
                monotonically_increasing_id().alias("row"),
                "text",
                split_words(col("text")).alias("words"),
            )
        )

        def profile_filter(
            predicate: Callable[[Column, Column], Column],
        ) -> tuple[float, set[int]]:
            matched = sample.where(predicate(col("text"), col("words"))).select("row")
            start = time.perf_counter()
            row_ids = {row_id for (row_id,) in matched.collect()}
            return time.perf_counter() - start, row_ids

        def baseline_predicate(text: Column, words: Column) -> Column:
            return octet_length(text) >= size(words)

        scan_seconds, all_row_ids = min(
            profile_filter(baseline_predicate) for _ in range(2)
        )
        profiles = {rule: profile_filter(rule.rejects) for rule in rules}
    steps = order_rules(
        {
            rule: max(seconds - scan_seconds, _MIN_SECONDS)
            for rule, (seconds, _) in profiles.items()
        },
        {rule: row_ids for rule, (_, row_ids) in profiles.items()},
        all_row_ids,
    )
    for rule, seconds, rejection_rate in steps:
        log.info(
            "Rule '%s' rejects %.1f%% in %.3f s",
            rule.name,
            100 * rejection_rate,
            seconds,
        )
    return steps


def order_rules(
    seconds: Mapping[Rule, float], rejected: Mapping[Rule, set[int]], row_ids: set[int]
) -> list[CascadeStep]:
    """Order the rules greedily by rejections per second among the remaining `row_ids`.

    A redundant rule, which rejects only rows that earlier rules reject, therefore moves to the end.
    """
    pending, steps = list(seconds), []
    while pending:
        best = max(
            pending,
            key=lambda r: (len(rejected[r] & row_ids) / seconds[r], -seconds[r]),
        )
        steps.append(
            CascadeStep(
                best,
                seconds[best],
                len(rejected[best] & row_ids) / max(len(row_ids), 1),
            )
        )
        pending.remove(best)
        row_ids = row_ids - rejected[best]
    return steps


def first_failed_rule(
    steps: Sequence[CascadeStep], text: Column, words: Column
) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are skipped."""
    failures = (when(step.rule.rejects(text, words), step.rule.name) for step in steps)
    return coalesce(*failures, lit(None).cast("string"))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass every rule, unchanged and without a shuffle.

    Rules depend only on a row's text, so duplicate rows are all kept or all dropped. Null and
    empty texts fail the minimum word count of the default rules.
    """
    steps = plan_cascade(docs, rules, sample_rows)
    text = text_or_empty()
    return docs.where(
        let(
            split_words(text),
            lambda words: first_failed_rule(steps, text, words).isNull(),
        )
    )


def assess_documents(
    docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics and `kept` flag.

    `base_failed` is the result of `BASE_RULES`, derived from the metrics. Only rows that pass go
    through the cascade of additional `rules`. A null or empty text has all-zero metrics and fails.
    """
    steps = plan_cascade(docs, rules, sample_rows)
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        n_words = size(words).cast("bigint")

        def build_result(n_repeat_words: Column) -> Column:
            base_failed = (n_words < MIN_WORDS) | _exceeds_repeat_limit(
                n_repeat_words, n_words
            )
            return struct(
                n_words.alias("n_words"),
                count_word_characters(words).alias("word_chars"),
                symbols(text).alias("n_symbols"),
                size(find_duplicate_lines(get_nonblank_lines(text)))
                .cast("bigint")
                .alias("n_dup_lines"),
                n_repeat_words.alias("n_repeat_words"),
                base_failed.alias("base_failed"),
                (~base_failed & first_failed_rule(steps, text, words).isNull()).alias(
                    "kept"
                ),
            )

        return let(count_repeated_words(words), build_result)

    return docs.select(
        "doc_id", inline(transform(array(split_words(text)), compute_metrics))
    )
