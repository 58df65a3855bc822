from itertools import combinations

import pytest

from gamekin.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def windows(text):
    return list(zip(*(text.split()[offset:] for offset in range(13))))


def test_matches_with_any_two_substitutions_but_not_three(spark):
    item = random_text(13, 1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, f"{random_text(n % 3, 2)} {replace_words(item, positions)}")
        for n, positions in enumerate(substitutions)
    ]
    flags = flag_contaminated(documents(spark, rows), benchmark(spark, [(1, item)]))
    expected = [(n, len(positions) == 2) for n, positions in enumerate(substitutions)]
    assert_same_rows(flags.select("doc_id", "contaminated"), expected)


def test_matches_brute_force_on_small_vocabulary(spark):
    rows = [(n, random_text(60, n, 3)) for n in range(60)]
    items = [(n, random_text(25, -1 - n * 100, 3)) for n in range(6)]

    def has_overlap(text, item):
        pairs = (
            (doc_ngram, item_ngram)
            for doc_ngram in windows(text)
            for item_ngram in windows(item)
        )
        return any(sum(a != b for a, b in zip(*pair)) <= 2 for pair in pairs)

    expected = [
        (n, [item_id for item_id, item in items if has_overlap(text, item)])
        for n, text in rows
    ]
    flags = flag_contaminated(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(flags.select("doc_id", "item_ids"), expected)
    assert 10 < sum(bool(item_ids) for _, item_ids in expected) < 50


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = random_text(40, 1)
    short = random_text(8, 2)
    items = [(1, item), (1, item), (None, short), (2, "too short"), (3, None), (4, "")]
    clean = [(1, None), (2, ""), (3, "too short"), (4, replace_words(short, [7]))]
    clean += [(5, random_text(50, 3))] * 2
    contaminated = [
        (
            5,
            f"{random_text(30_000, 4)}: {replace_words(item, [20]).upper().replace(' ', ', ')}.",
        ),
        *[(None, short, None, None)] * 2,
    ]
    docs = with_clashing_columns(documents(spark, clean + contaminated))
    items = with_clashing_columns(benchmark(spark, items))
    expected = [(5, 1, 30_000, 0, 40), (None, None, 0, 0, 8)]
    assert_same_rows(find_benchmark_overlaps(docs, items), expected)
    assert_same_rows(
        drop_contaminated(docs, items), with_clashing_columns(documents(spark, clean))
    )


def test_handles_empty_inputs(spark):
    rows = [(1, random_text(20, 1))]
    assert flag_contaminated(documents(spark, []), benchmark(spark, rows)).isEmpty()
    flags = flag_contaminated(documents(spark, rows), benchmark(spark, []))
    assert_same_rows(flags, [(1, False, [], 0)])


def test_rejects_masks_that_would_miss_contamination():
    with pytest.raises(ValueError, match="No mask"):
        OverlapConfig(masks=("1111111",))
