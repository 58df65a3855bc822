import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamekin.llm import jobs, jobs_sql
from gamekin.llm.substrings import drop_repeated_passages, find_frequent_prefixes
from gamekin.llm.suffix_tree import NO_WORD, find_maximal_repeats
from gamekin.llm.words import Words
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, run_sql


def brute_force(rows, width):
    def enumerate_ngrams(tokens):
        return enumerate(zip(*(tokens[offset:] for offset in range(width))))

    first_doc_by_ngram = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(words(text)):
            first_doc_by_ngram[ngram] = min(
                first_doc_by_ngram.get(ngram, math.inf), doc_id_sort_key(doc_id)
            )
    for doc_id, text in rows:
        tokens = words(text)
        repeat_starts = [
            pos
            for pos, ngram in enumerate_ngrams(tokens)
            if first_doc_by_ngram[ngram] < doc_id_sort_key(doc_id)
        ]
        removed_positions = {
            pos + offset for pos in repeat_starts for offset in range(width)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        )
        yield doc_id, len(tokens), len(removed_positions), deduplicated_text


def doc_id_sort_key(doc_id):
    return math.inf if doc_id is None else doc_id


@settings(deadline=None)
@given(
    st.lists(st.text("ab é😀\x00\t\n\x0b\x1c ", max_size=40), min_size=1, max_size=5)
)
def test_words_are_split_hashed_and_joined(texts):
    actual = Words.of(pa.array(["cut off", *texts])[1:])
    expected = [words(text) for text in texts]
    all_words = [word for tokens in expected for word in tokens]
    assert (
        len(set(zip(all_words, actual.hashes())))
        == len(set(all_words))
        == len(set(actual.hashes()))
    )
    joined = actual.joined(np.arange(len(all_words)), actual.counts)
    assert joined.to_pylist() == [" ".join(tokens) for tokens in expected]


def test_maximal_repeats_exclude_extendable_nodes():
    leaves = [
        (1, "x", "a b c d"),
        (2, "y", "a b c dd"),
        (3, NO_WORD, "a b"),
        (1, "a", "b c d"),
        (2, "a", "b c dd"),
        (4, NO_WORD, "a bb c"),
        (5, NO_WORD, "a b\x01 c"),
    ]
    table = pa.table(list(zip(*leaves)), ["ordinal", "before", "suffix"])
    assert_same_rows(find_maximal_repeats(table, 2), [(2, 3, 1), (3, 2, 1)])


@pytest.mark.parametrize(
    "width, vocabulary, group_suffixes", [(3, 9, 8), (7, 3, 100), (13, 2, 9999)]
)
def test_matches_brute_force_for_any_group_size(
    spark, width, vocabulary, group_suffixes
):
    frequent_phrase = random_text(width, "hot")
    rows = [(7 * n % 61 - 9, random_text(5 + 2 * n, n, vocabulary)) for n in range(60)]
    rows += [
        (100 + n, f"{random_text(2, n % 7)} {frequent_phrase} {random_text(4, n // 2)}")
        for n in range(40)
    ]
    result = drop_repeated_passages(documents(spark, rows), width, group_suffixes)
    assert_same_rows(result.drop("spans"), list(brute_force(rows, width)))


def test_frequent_prefixes_are_extended_until_groups_fit_size_limit(spark):
    rows = [(n, f"of the {random_text(2, n)}") for n in range(30)] + [
        (50, "a rare one here")
    ]
    levels = find_frequent_prefixes(
        spark.createDataFrame(rows, "ordinal long, phrase string"), 4, 10
    )
    assert [level.sources.tolist() for level in levels] == [[0], [0]]


def test_deduplicates_edge_case_rows_and_reports_removed_spans(spark):
    passage = random_text(60, 1)
    long_text = random_text(50_000, 2)
    rows = [
        (None, passage),
        (2**40, f"{random_text(5, 3)}\t{passage.replace(' ', chr(10))}  é😀"),
        *[(5, f"{passage} {passage}")] * 2,
        (5, random_text(14, 4)),
        (6, long_text),
        (7, replace_words(long_text, [100, 110, 30_000])),
        (8, "la " * 9_000),
        (9, "la " * 13),
        *enumerate([None, "", " \n", "too short", "too short"], 10),
    ]
    result = drop_repeated_passages(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(result.drop("spans"), list(brute_force(rows, 13)))
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in result.collect()}
    assert spans[2**40] == [(5, 60, 5)]
    assert spans[7] == [(0, 100, 6), (111, 29_889, 6), (30_001, 19_999, 6)]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).isEmpty()


def test_repeated_passage_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, jobs_sql.REPEATED_PASSAGE_REPORT)
    assert_same_rows(jobs.repeated_passage_report(spark, sample_dir), expected)
