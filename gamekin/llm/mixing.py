"""Temperature-based mixing: build a training order with a target token share for each source.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps
the original distribution, and 0 weights all sources equally. The exponent is lowered until the mix
reaches the target entropy, or until the smallest source would exceed the epoch limit.
"""

import logging
import math
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    lit,
    pmod,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

from gamekin.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    ordinal_to_doc_id,
    indices,
    key_columns,
    pack_keyed_rows,
    text_or_empty,
)
from gamekin.operators.skew import add_running_total
from gamekin.sources.workspace import materialize, stored

log = logging.getLogger(__name__)

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 8
_PASSES = 4


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `evenness` is the target entropy of the weights as a fraction of its maximum. `max_epochs`, the
    limit on passes over any source, takes precedence. `budget_tokens` defaults to the size of the
    corpus. Sources are shuffled in blocks of about `block_tokens` tokens.
    """

    evenness: float = 0.98
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 65_536
    seed: int = 0


def build_mixing_order(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Build the training order, with one row for each time a document is sampled.

    Returns `doc_id`, `source`, `weight`, `epoch`, `block`, `n_tokens` and `position`.

    Tokens are whitespace-delimited words. Each epoch reshuffles a source's blocks, and the source
    is truncated before the first document that would exceed its `weight` times the budget.
    `position` lies between 0 and 1, and any interval of it mixes the sources by their weights.

    Null is treated as a separate source, and texts without words are excluded. Duplicate rows are
    sampled as one document with their combined token count. The order depends on `mix.seed`, not on
    the partitioning.
    """
    output_cols = ["origin.source", "weight", "epoch", "block", "n_tokens", "position"]
    return _allocate_documents(docs, mix).select(
        ordinal_to_doc_id().alias("doc_id"), *output_cols
    )


def mix_documents(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Return each row unchanged, as many times as `build_mixing_order` samples it (possibly zero)."""
    keyed_rows = pack_keyed_rows(docs).withColumn(
        "origin", struct(col("row.source").alias("source"))
    )
    return keyed_rows.join(
        _allocate_documents(docs, mix).select(*DOC_KEY, "origin"), [*DOC_KEY, "origin"]
    ).select("row.*")


def compute_source_weights(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add `weight` and `budget` to a materialized table of sources with positive `tokens`."""
    n_sources, total_tokens = sources.select(
        count("*"), zeroifnull(F.sum("tokens"))
    ).first()
    budget = total_tokens if mix.budget_tokens is None else mix.budget_tokens
    if n_sources and budget > mix.max_epochs * total_tokens:
        raise ValueError(
            f"{mix.max_epochs} epochs of {total_tokens} tokens cannot fill {budget}"
        )
    exponent = 1.0
    if n_sources > 1:
        exponent = _bisect_exponent(
            sources, mix.evenness * math.log(n_sources), budget / mix.max_epochs
        )
    log.info("Mixing %d sources with an exponent of %.4f", n_sources, exponent)
    raw_weight = F.pow("tokens", lit(exponent))
    weight = raw_weight / lit(sources.select(F.sum(raw_weight)).first()[0])
    source_budget = F.round(weight * budget).cast("bigint")
    return sources.withColumns({"weight": weight, "budget": source_budget})


def _bisect_exponent(
    sources: DataFrame, target_entropy: float, tokens_per_epoch: float
) -> float:
    """Find the largest exponent meeting `target_entropy`, raised if the epoch limit requires it.

    Entropy and oversampling both decrease as the exponent grows, so one bisection covers both.
    """
    low, high = 0.0, 1.0
    log_weight = col("exponent") * F.log("tokens")
    raw_weight = exp(log_weight)
    for _ in range(_PASSES):
        exponents = np.linspace(low, high, 2**_BISECTIONS_PER_PASS + 1).tolist()
        meets_entropy_target = (
            F.log(F.sum(raw_weight))
            - F.sum(raw_weight * log_weight) / F.sum(raw_weight)
            >= target_entropy
        )
        exceeds_max_epochs = tokens_per_epoch * F.max(
            raw_weight / col("tokens")
        ) > F.sum(raw_weight)
        is_too_low = dict(
            sources.select(
                "tokens", explode(lit(np.array(exponents))).alias("exponent")
            )
            .groupBy("exponent")
            .agg(meets_entropy_target | exceeds_max_epochs)
            .collect()
        )
        if is_too_low[high]:
            break
        index = bisect_left(
            exponents, True, key=lambda exponent: not is_too_low[exponent]
        )
        low = exponents[max(index - 1, 0)]
        high = exponents[index]
        if low == high:
            break
    return high


@stored
def _allocate_documents(docs: DataFrame, mix: MixConfig) -> DataFrame:
    n_tokens = col("n_tokens")
    seed = lit(mix.seed)
    doc_token_counts = materialize(
        docs.groupBy(
            *key_columns(), struct(col("source").alias("source")).alias("origin")
        )
        .agg(F.sum(regexp_count(text_or_empty(), lit(WORD_PATTERN))).alias("n_tokens"))
        .where(n_tokens > 0)
    )
    source_totals = materialize(
        doc_token_counts.groupBy("origin").agg(F.sum(n_tokens).alias("tokens"))
    )
    source_weights = compute_source_weights(source_totals, mix)
    n_blocks = ceil(col("tokens") / mix.block_tokens)
    block_assignments = doc_token_counts.join(source_totals, "origin").select(
        *doc_token_counts.columns,
        pmod(xxhash64(*DOC_KEY, seed), n_blocks).alias("block"),
    )

    n_epochs = ceil(col("budget") / col("tokens")).cast("int")
    blocks = materialize(
        block_assignments.groupBy("origin", "block")
        .agg(F.sum(n_tokens).alias("size"))
        .join(source_weights, "origin")
        .withColumn("epoch", explode(indices(n_epochs)))
    )
    block_order = ["epoch", xxhash64("origin", "block", "epoch", seed), "block"]
    selected_blocks = (
        add_running_total(blocks, ["origin"], block_order, col("size"), "through")
        .withColumn("before", col("through") - col("size"))
        .where(col("before") < col("budget"))
    )

    doc_order = [xxhash64(*DOC_KEY, "epoch", seed), *DOC_KEY]
    block_window = Window.partitionBy("origin", "block", "epoch").orderBy(*doc_order)
    return (
        block_assignments.join(selected_blocks, ["origin", "block"])
        .withColumn("end", col("before") + F.sum(n_tokens).over(block_window))
        .where(col("end") <= col("budget"))
        .withColumn("position", (col("end") - n_tokens / 2) / col("budget"))
        .select(*DOC_KEY, "origin", "weight", "epoch", "block", "n_tokens", "position")
    )
