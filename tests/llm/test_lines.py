from random import Random
from unittest.mock import patch

import pytest

from gamekin.llm.lines import deletion_variants, drop_repeated_lines
from gamekin.sources.workspace import materialize
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    uses_python_udf,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, token_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, token_b in enumerate(b):
            row.append(
                min(prev_row[j] + (token_a != token_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force(rows, max_edits, min_chars, min_words=10):
    def is_word_level_match(a, b):
        return max(len(a), len(b)) >= min_words and edit_distance(a, b) <= max_edits

    seen = set()
    for doc_id, text in rows:
        lines, retained, n_exact = text.split("\n"), [], 0
        for line in lines:
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if not words(line):
                retained.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif all(edit_distance(line, other) > max_edits for other in candidates):
                if not any(
                    is_word_level_match(words(line), words(other)) for other in seen
                ):
                    retained.append(line)
            seen.add(line)
        yield doc_id, len(lines), n_exact, len(lines) - len(
            retained
        ) - n_exact, "\n".join(retained)


@pytest.mark.parametrize("max_edits, min_chars", [(0, 1), (1, 1), (1, 6), (2, 2)])
def test_matches_brute_force_on_small_alphabet(spark, max_edits, min_chars):
    rng = Random(max_edits)
    lines = ["".join(rng.choices("aab😀 ", k=rng.randrange(11))) for _ in range(360)]
    rows = [(n - 5, "\n".join(lines[n::40])) for n in range(40)]
    result = drop_repeated_lines(documents(spark, rows[::-1]), max_edits, min_chars)
    assert_same_rows(result, list(brute_force(rows, max_edits, min_chars)))
    assert not uses_python_udf(result)


@pytest.mark.parametrize(
    "max_edits, min_words", [(0, 2), (1, 1), (1, 5), (2, 1), (2, 6)]
)
def test_matches_brute_force_on_small_vocabulary(spark, max_edits, min_words):
    rng = Random(min_words)
    lines = [
        random_text(rng.randrange(10), n, vocabulary=3).replace(
            " ", rng.choice([" ", " \t"])
        )
        for n in range(240)
    ]
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    result = drop_repeated_lines(documents(spark, rows[::-1]), max_edits, 20, min_words)
    assert_same_rows(result, list(brute_force(rows, max_edits, 20, min_words)))


def test_drops_long_lines_that_differ_by_one_word(spark):
    # All lines and their corrupted copies are synthetic test data.
    line = random_text(79, 1)
    long_line = random_text(3_000, 2)
    ten_words = random_text(10, 3)
    nine_words = random_text(9, 4)
    original = "\n".join([line, long_line, ten_words, nine_words])
    near_duplicates = [
        *(replace_words(line, [position]) for position in (0, 39, 78)),
        f"inserted {line}",
        line.partition(" ")[2],
        line.replace(" ", "  "),
        line.replace(" ", "", 1),
        replace_words(long_line, [1_500]),
        replace_words(ten_words, [4]),
        ten_words.rpartition(" ")[0],
        f"{nine_words} appended",
    ]
    distinct = f"{replace_words(line, [5, 6])}\n{replace_words(nine_words, [4])}"
    docs = documents(
        spark, [(1, original), (2, "\n".join(near_duplicates)), (3, distinct)]
    )
    assert_same_rows(
        drop_repeated_lines(docs),
        [(1, 4, 0, 0, original), (2, 11, 0, 11, ""), (3, 2, 0, 0, distinct)],
    )


def test_keeps_only_first_of_many_lines_that_differ_by_one_word(spark):
    rows = [
        (n, replace_words(random_text(12, 1), [7], seed=n * n)) for n in range(2_000)
    ]
    assert_same_rows(
        drop_repeated_lines(documents(spark, rows)),
        [(0, 1, 0, 0, rows[0][1]), *((n, 1, 0, 1, "") for n in range(1, 2_000))],
    )


def test_handles_edge_case_rows_and_very_long_lines(spark):
    line = random_text(8, 1)
    long_line = random_text(20_000, 2)
    separator = "=" * 30_000
    rows = [
        (None, f"{line}\nown"),
        (1, f"{line}\n\n{long_line}\n{separator}"),
        (1, f"{line}\n\n{long_line}\n{separator}"),
        (1, "same id"),
        (
            2,
            f"{long_line[:700]}#{long_line[701:]}\n\n{separator[:99]}+{separator[99:]}\n{line}!",
        ),
        (3, None),
        (4, ""),
    ]
    assert_same_rows(
        drop_repeated_lines(with_clashing_columns(documents(spark, rows))),
        [
            (None, 2, 1, 0, "own"),
            *[(1, 4, 0, 0, rows[1][1])] * 2,
            (1, 1, 0, 0, "same id"),
            (2, 4, 0, 3, ""),
            (3, 1, 0, 0, ""),
            (4, 1, 0, 0, ""),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_skips_character_variants_when_word_level_matching_applies(spark):
    # The line and its misspelt copy are synthetic test data.
    line = random_text(40, 1)
    docs = documents(spark, [(1, line), (2, f"#{line[1:]}")])
    by_words_flags = []

    def deletion_variants_spy(lines_df, *args):
        by_words_flags.extend(row.by_words for row in lines_df.collect())
        return deletion_variants(lines_df, *args)

    with patch("gamekin.llm.lines.deletion_variants", deletion_variants_spy):
        assert_same_rows(
            drop_repeated_lines(docs), [(1, 1, 0, 0, line), (2, 1, 0, 1, "")]
        )
    assert by_words_flags == [True, True]


def test_scans_each_line_once_for_all_word_segments(spark):
    # The lines and their misspelt copies are synthetic test data.
    short_line = random_text(8, 1)
    long_line = random_text(41, 2)
    original = f"{short_line}\n{long_line}"
    docs = documents(
        spark,
        [
            (1, original),
            (2, f"é{short_line[1:]}\n{short_line}é\né {long_line}\n{long_line} é"),
        ],
    )
    with patch("gamekin.llm.lines.materialize", wraps=materialize) as materialize_spy:
        assert_same_rows(
            drop_repeated_lines(docs), [(1, 2, 0, 0, original), (2, 4, 0, 4, "")]
        )
    (hashed_lines,) = materialize_spy.call_args_list[0].args
    plan = hashed_lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("substring_index(spaced") == 1


def test_detects_split_words_in_long_lines_without_character_segments(spark):
    # The lines and their corrupted copies are synthetic test data.
    lines = []
    near_duplicates = []
    char_segmented_counts = []
    for n_words in (8, 9, 10, 11, 30):
        for position in range(n_words):
            for separator in (" ", " 😀", "\t"):
                tokens = random_text(
                    n_words, f"{n_words} {position} {separator}"
                ).split(" ")
                unsplit_line = " ".join(
                    [
                        *tokens[:position],
                        f"a😀{tokens[position]}",
                        *tokens[position + 1 :],
                    ]
                )
                pair = [unsplit_line, unsplit_line.replace("😀", separator)]
                lines.append(pair[position % 2])
                near_duplicates.append(pair[1 - position % 2])

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "char_segments" in materialized_df.columns:
            char_segmented_counts.append(
                materialized_df.where("char_segments IS NOT NULL").count()
            )
        return materialized_df

    original, n = "\n".join(lines), len(lines)
    with patch("gamekin.llm.lines.materialize", materialize_spy):
        result = drop_repeated_lines(
            documents(spark, [(1, original), (2, "\n".join(near_duplicates))])
        )
    assert_same_rows(result, [(1, n, 0, 0, original), (2, n, 0, n, "")])
    assert set(char_segmented_counts) == {
        sum(len(words(line)) < 10 for line in lines + near_duplicates)
    }
