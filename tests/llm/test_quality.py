from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import array, col, raise_error

from gamekin.llm import jobs, jobs_sql
from gamekin.llm.quality import (
    Rule,
    CascadeStep,
    assess_documents,
    first_failed_rule,
    filter_by_quality,
    order_rules,
    plan_cascade,
    count_repeated_words,
)
from tests.llm.corpus import (
    documents,
    random_text,
    uses_python_udf,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows, run_sql

# The low-quality texts are synthetic test data.
LOW_QUALITY_TEXTS = {
    "too few words": random_text(19, 1),
    "repeats": f"{random_text(60, 2)} {random_text(15, 3)} {random_text(15, 3)}",
    "symbols": random_text(80, 4).replace(" ", " | "),
    "capitals": random_text(80, 5).upper(),
    "digits": " ".join(str(1000 + 37 * n) for n in range(80)),
    "word length": " ".join(random_text(5, n).replace(" ", "") for n in range(30)),
    "stutter": " ".join(f"{word} {word}" for word in random_text(20, 8).split()),
    "duplicate lines": "\n".join(
        f"{random_text(6, 6)}\n{random_text(3, n + 10)}" for n in range(9)
    ),
    "teasers": "\n".join(f"{random_text(8, n)}..." for n in range(5)),
    "placeholder": f"Lorem ipsum {random_text(50, 7)}",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a b\x0bc\r\nc\r\nc\r\n\n \n ",
    "é😀 " * 30,
    "a " * 8,
    "a " * 9,
]


def repeated_ngram_positions(tokens, width):
    ngrams = [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
    ngram_counts = Counter(ngrams)
    return {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(width)
    }


def counts(text):
    tokens, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    repeated_positions = repeated_ngram_positions(tokens, 8)
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        random_text(60_000, 1, 4),
        *(random_text(90, n, 2) for n in range(20)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, "another text")]
    report = assess_documents(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        report.drop("kept"), [(doc_id, *counts(text)) for doc_id, text in rows]
    )
    assert not uses_python_udf(report)


@pytest.mark.parametrize("width", [1, 3, 5, 8])
def test_counts_repeated_words_with_shared_prefixes_at_any_ngram_width(spark, width):
    # Synthetic words whose suffixes sort before and after the tab that terminates an n-gram.
    vocabulary = ["a", "a\x01", "a1"]
    token_lists = [
        Random(n_words).choices(vocabulary, k=n_words) for n_words in range(0, 150, 3)
    ]
    df = spark.createDataFrame(
        list(enumerate(token_lists)), "id int, words array<string>"
    )
    expected = [
        (n, len(repeated_ngram_positions(tokens, width)))
        for n, tokens in enumerate(token_lists)
    ]
    assert_same_rows(
        df.select("id", count_repeated_words(col("words"), width)), expected
    )


def test_drops_low_quality_rows_and_preserves_clean_rows(spark):
    clean = [
        (1, random_text(20, 1)),
        (1, random_text(20, 1)),
        (None, random_text(30_000, 2), None, None),
    ]
    docs = documents(
        spark, [*clean, *enumerate([*LOW_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS], 10)]
    )
    filtered_df = filter_by_quality(with_clashing_columns(docs))
    assert_same_rows(filtered_df, with_clashing_columns(documents(spark, clean)))


def test_cascade_plan_measures_rejection_rate_of_each_rule(spark):
    steps = plan_cascade(
        documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), random_text(50, 0)]))
    )
    assert {step.rule.name for step in steps} == LOW_QUALITY_TEXTS.keys()
    assert [step.rejected_share for step in steps] == [
        1 / n for n in range(len(LOW_QUALITY_TEXTS) + 1, 1, -1)
    ]


def test_rules_are_ordered_by_new_rejections_per_second():
    slow, cheap, redundant, noop = (
        Rule(name, None) for name in ("slow", "cheap", "echo", "idle")
    )
    seconds = {slow: 10.0, noop: 2.0, redundant: 1.5, cheap: 1.0}
    rejected = {slow: {1, 2, 3, 4, 5}, noop: set(), redundant: {1, 2}, cheap: {1, 2}}
    steps = order_rules(seconds, rejected, set(range(10)))
    assert [step.rule for step in steps] == [cheap, slow, redundant, noop]


def test_cascade_short_circuits_after_first_rejection(spark):
    first = Rule("first", lambda text, words: text == "bad")
    failing = Rule("failing", lambda text, words: raise_error(text).isNull())
    failed_rule = first_failed_rule(
        [CascadeStep(first, 0, 0), CascadeStep(failing, 0, 0)], col("text"), array()
    )
    assert collect_rows(documents(spark, [(1, "bad")]).select(failed_rule)) == [
        ("first",)
    ]


def test_empty_input_returns_no_rows(spark):
    assert assess_documents(documents(spark, [])).isEmpty()
    assert filter_by_quality(documents(spark, [])).isEmpty()


def test_quality_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.QUALITY_REPORT)
    assert_same_rows(jobs.quality_report(spark, sample_dir), expected)
