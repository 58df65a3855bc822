from collections import Counter

import numpy as np
import pytest

from gamekin.llm.mixing import MixConfig, mix_documents, build_mixing_order
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_same_rows

SOURCES = ["web"] * 900 + ["books"] * 160 + ["code"] * 40
ROWS = [(n, "word " * (5 + n % 11), "en", source) for n, source in enumerate(SOURCES)]
TOKENS = {
    name: sum(row[1].count(" ") for row in ROWS if row[3] == name)
    for name in set(SOURCES)
}


def summarize_by_source(order):
    summary = order.groupby("source").agg(
        weight=("weight", "first"), used=("n_tokens", "sum")
    )
    return summary.assign(tokens=summary.index.map(TOKENS))


def test_weights_are_temperature_scaled_to_target_entropy(spark):
    config = MixConfig(evenness=0.8, max_epochs=10, block_tokens=300)
    order = build_mixing_order(documents(spark, ROWS), config).toPandas()
    sources = summarize_by_source(order)
    assert -(sources.weight * np.log(sources.weight)).sum() == pytest.approx(
        0.8 * np.log(3)
    )
    slopes = np.diff(np.log(sources.weight)) / np.diff(np.log(sources.tokens))
    assert slopes[0] == pytest.approx(slopes[1]) and 0 < slopes[0] < 1
    assert (
        (sources.weight * sum(TOKENS.values()) - sources.used).between(-0.5, 15.5).all()
    )

    sample_counts = Counter(order.doc_id)
    for name in TOKENS:
        assert np.ptp([sample_counts[row[0]] for row in ROWS if row[3] == name]) <= 1
    for _, samples in order.sort_values("position").groupby("source"):
        assert samples.epoch.is_monotonic_increasing
        blocks = samples[["epoch", "block"]]
        assert blocks.diff().ne(0).any(axis=1).sum() == len(blocks.drop_duplicates())
    first_quarter = summarize_by_source(order[order.position < 0.25]).used
    assert np.allclose(first_quarter / first_quarter.sum(), sources.weight, atol=0.01)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    config = MixConfig(evenness=1.0, max_epochs=2.5, budget_tokens=8_000)
    order = build_mixing_order(documents(spark, ROWS), config).toPandas()
    assert summarize_by_source(order).weight["code"] * 8_000 == pytest.approx(
        2.5 * TOKENS["code"]
    )
    assert order.epoch.max() == 2
    with pytest.raises(ValueError, match="cannot fill"):
        build_mixing_order(
            documents(spark, ROWS), MixConfig(max_epochs=1, budget_tokens=10**6)
        )


def test_order_depends_on_seed_but_not_partitioning(spark, request):
    docs = documents(spark, ROWS)
    config = MixConfig(block_tokens=100)
    order = build_mixing_order(docs, config).drop("weight")
    reseeded_order = build_mixing_order(docs, MixConfig(block_tokens=100, seed=1)).drop(
        "weight"
    )
    assert not order.exceptAll(reseeded_order).isEmpty()
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        build_mixing_order(docs.repartition(7), config).drop("weight"), order
    )


def test_balanced_sources_with_edge_case_rows_are_not_resampled(spark):
    long_text = "word " * 50_000
    rows = [
        *[(1, long_text, None, None)] * 2,
        (1, long_text, "en", "a"),
        (None, long_text, "en", "a"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (2, None), (3, ""), (4, " ")])
    )
    assert_same_rows(mix_documents(docs), with_clashing_columns(documents(spark, rows)))


def test_empty_input_returns_no_rows(spark):
    assert build_mixing_order(documents(spark, [])).isEmpty()
