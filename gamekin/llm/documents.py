"""Input contract for the corpus operators, and their shared join and sampling helpers.

A document is a row with an integer `doc_id` and a `text`. Unless an operator says otherwise:

- a null text is treated as empty, and texts are never truncated;
- "earlier" means a smaller `doc_id`, with nulls sorted last;
- rows with the same `doc_id` and text are one document, and each of them gets its result;
- rows with the same `doc_id` but different texts get separate results;
- other columns, whatever their names, are ignored by reports and passed through by filters;
- an empty input gives an empty result with the usual schema.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

# Composite key that identifies a document even if ids are null or duplicated.
DOC_KEY = ["ordinal", "text_hash"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ORDINAL = 2**63 - 1
# Log2 of the number of 64-bit words in the Bloom filter, regardless of how many keys it holds.
_BLOOM_SLOT_BITS = 19


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, without normalizing the tokens."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`. Spark would re-evaluate it per element inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def key_columns() -> list[Column]:
    ordinal = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ORDINAL))
    return [ordinal.alias("ordinal"), xxhash64(text_or_empty()).alias("text_hash")]


def ordinal_to_doc_id(ordinal: str | Column = "ordinal") -> Column:
    """Convert an ordinal back to its nullable `doc_id`."""
    return nullif(ordinal, lit(_MAX_ORDINAL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `DOC_KEY` and `text`, replacing null text with an empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and pack the input columns into a `row` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose `keys` are not in `lookup`, with no false negatives or shuffle of `df`.

    Broadcasts a fixed-size blocked Bloom filter. Beyond a few million keys the false positive rate
    rises, so the downstream join shuffles more data but remains correct.
    """
    key_hash = xxhash64(*keys)
    slot = shiftrightunsigned(key_hash, 64 - _BLOOM_SLOT_BITS)
    bitmask = lit(0).cast("bigint")
    for shift in (0, 6, 12):
        bit_idx = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
        )
    bloom_filter = lookup.groupBy(slot.alias("_slot")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (slot == col("_slot")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def join_with_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `df` and inner join it to a materialized `lookup` that matches few of its rows."""
    return apply_bloom_filter(df, lookup, keys).join(lookup, list(keys))


def bounded_sample(
    df: DataFrame, n_rows: int, text_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Deterministically sample the `n_rows` distinct rows of `df` to fit in a single process.

    Returns at most `max_rows` rows, whose untruncated `text_col` values total at most `max_bytes`.
    Rows are filtered before the shuffle, so no task collects more than the sample.
    """
    row_hash = xxhash64(*df.columns)
    n_bytes = octet_length(text_col)
    fraction = min(1.0, 1.2 * max_rows / max(n_rows, 1))
    sampled = df.where(
        (row_hash / 2.0**64 + 0.5 <= fraction) & (n_bytes <= max_bytes)
    ).distinct()
    cumulative_window = (
        Window.partitionBy(lit(0))
        .orderBy(row_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sampled.orderBy(row_hash)
        .limit(max_rows)
        .withColumn("_bytes", F.sum(n_bytes).over(cumulative_window))
        .where(col("_bytes") <= max_bytes)
        .drop("_bytes")
    )
