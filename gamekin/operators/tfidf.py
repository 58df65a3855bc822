"""TF-IDF on long-format tables, with one row per item and term and no vocabulary size limit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gamekin.functions.numbers import l2_norm


def idf(n_docs: Column, doc_freq: Column) -> Column:
    """Return the smoothed IDF of a term that occurs in `doc_freq` of `n_docs` items."""
    return log((n_docs + 1) / (doc_freq + 1))


def count_terms(texts: DataFrame, item_key: Sequence[str], terms: Column) -> DataFrame:
    """Compute the term frequency `tf` of each `term` across an item's `terms` arrays."""
    occurrences = texts.select(*item_key, explode(terms).alias("term"))
    return occurrences.groupBy(*item_key, "term").agg(count("*").alias("tf"))


def fit_idf(
    term_counts: DataFrame, corpus_sizes: DataFrame, space: Sequence[str]
) -> DataFrame:
    """Return `df`, `m` and `idf` for every term, given the number of items `m` in each space."""
    doc_freqs = term_counts.groupBy(*space, "term").agg(count("*").alias("df"))
    return doc_freqs.join(corpus_sizes, list(space)).withColumn(
        "idf", idf(col("m"), col("df"))
    )


def apply_idf(
    term_counts: DataFrame, statistics: DataFrame, space: Sequence[str]
) -> DataFrame:
    """Add `df` and `weight` to the term counts on which the materialized `statistics` were fitted.

    Spark broadcasts materialized statistics while they are small. Beyond that, adaptive query
    execution splits the skewed partitions of the common terms.
    """
    term_key = ["term", *space]
    joined = term_counts.join(
        statistics.select(*term_key, "df", "idf"), term_key, "left"
    )
    return joined.select(
        *term_counts.columns, "df", (col("tf") * col("idf")).alias("weight")
    )


def weigh_unseen(
    term_counts: DataFrame,
    statistics: DataFrame,
    corpus_sizes: DataFrame,
    space: Sequence[str],
) -> DataFrame:
    """Add `known` and `weight` to unseen items' term counts; unknown terms have a `df` of 0."""
    term_key = ["term", *space]
    joined = term_counts.join(statistics.select(*term_key, "df"), term_key, "left")
    term_idf = idf(zeroifnull("m"), zeroifnull("df"))
    return joined.join(corpus_sizes, list(space), "left").select(
        *term_counts.columns,
        col("df").isNotNull().alias("known"),
        (col("tf") * term_idf).alias("weight"),
    )


def to_vectors(
    weights: DataFrame,
    space: Sequence[str],
    id_column: str,
    is_unshared: Column | None = None,
) -> DataFrame:
    """Collect each item's weights into one vector frame row, hashing terms to 64 bits.

    Terms matching `is_unshared` must not occur in any vector that the item is compared with.
    They are collapsed into one term with the same L2 norm, which preserves all distances.
    """
    entry = struct(xxhash64("term").alias("term"), "weight")
    entries = collect_list(entry)
    if is_unshared is not None:
        unshared_norm = sqrt(F.sum(when(is_unshared, col("weight") * col("weight"))))
        placeholder = struct(
            xxhash64("id", lit(0)).alias("term"), unshared_norm.alias("weight")
        )
        shared = collect_list(when(~is_unshared, entry))
        entries = when(unshared_norm > 0, array_append(shared, placeholder)).otherwise(
            shared
        )
    return (
        weights.withColumnRenamed(id_column, "id")
        .repartition("id")
        .groupBy("id", *space)
        .agg(sort_array(entries).alias("entries"))
        .select(
            *space,
            "id",
            col("entries.term").alias("terms"),
            col("entries.weight").alias("weights"),
        )
    )


def normalize_vectors(vectors: DataFrame, target_norm: float = 1.0) -> DataFrame:
    """Scale vectors to an L2 norm of `target_norm`. Zero vectors can't scale and are dropped."""
    return (
        vectors.where(exists("weights", lambda weight: weight != 0))
        .withColumn("_divisors", array_repeat(l2_norm() / target_norm, size("weights")))
        .withColumn("weights", zip_with("weights", "_divisors", try_divide))
        .drop("_divisors")
    )
