from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from gamekin.llm.bag_minhash import compute_signatures
from gamekin.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from gamekin.llm.words import mix64
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows


def weighted_jaccard(a, b):
    return (a & b).total() / (a | b).total()


def brute_force(rows):
    bags = {}
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for doc_id, text in rows:
        tokens = words(text.lower())
        bags[doc_id] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
    for a, b in combinations(bags, 2):
        if b not in clusters[a] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (doc, min(cluster), len(cluster), doc == min(cluster))
        for doc, cluster in clusters.items()
    ]


def signatures_of(bags, signature_size):
    entries = [
        (bag_id, *item) for bag_id, bag in enumerate(bags) for item in bag.items()
    ]
    bag_ids, elements, weights = np.array(entries).T
    return compute_signatures(
        bag_ids, mix64(elements.astype(np.uint64)), weights, len(bags), signature_size
    )


@pytest.mark.parametrize(
    "a, b",
    [
        ({1: 1}, {1: 2}),
        ({1: 5}, {1: 7}),
        ({1: 700, 2: 3}, {1: 1000, 3: 90}),
        ({n: 1 + n % 3 for n in range(300)}, {n: 1 + n % 4 for n in range(40, 320)}),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity_without_bias(a, b):
    bags = [
        {1000 * n + key: w for key, w in bag.items()}
        for n in range(60)
        for bag in (a, b)
    ]
    signatures = signatures_of(bags, 256)
    expected = weighted_jaccard(Counter(a), Counter(b))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        expected, abs=0.015
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = {1: 3, 2: 1, 3: 40}
    others = [dict.fromkeys(range(n), 1) for n in (1, 9, 50_000)]
    assert (signatures_of([bag], 64)[0] == signatures_of([*others, bag], 64)[-1]).all()


def test_clusters_match_brute_force(spark):
    rng = Random(0)
    base = random_text(150, 1)
    passage = random_text(80, 2)
    texts = [
        replace_words(base, rng.sample(range(150), n % 6), n % 5) for n in range(90)
    ]
    texts += [f"{passage} {random_text(1 + n % 30, n + 10)}" for n in range(60)]
    # Add a transitive chain with disjoint endpoints, and pairs at and just below the threshold.
    texts += [
        " ".join(random_text(400, 3).split()[n : n + 100]) for n in range(0, 300, 9)
    ]
    texts += [
        random_text(104, 4),
        random_text(84, 4),
        random_text(104, 5),
        random_text(83, 5),
    ]
    texts += [
        "la " * 100,
        "la " * 90,
        "la " * 30,
        "one two",
        "ONE  two",
        "two one",
        base,
        base,
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_same_rows(cluster_near_duplicates(documents(spark, rows)), brute_force(rows))


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = random_text(40_000, 1)
    retained = [
        (1, long_text),
        (1, random_text(30, 2)),
        (2, None, None, None),
        (5, "twice", "de"),
    ]
    retained.append((None, "alone"))
    duplicates = [
        (None, long_text),
        (9, replace_words(long_text, [7])),
        (3, ""),
        (4, " \n"),
        (5, "twice"),
        (1, long_text),
    ]
    docs = with_clashing_columns(documents(spark, duplicates + retained))
    assert_same_rows(
        drop_near_duplicates(docs), with_clashing_columns(documents(spark, retained))
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
