"""Detect benchmark contamination in training documents with spaced seeds and Spark built-ins.

A seed hashes the tokens at a mask's 1-positions and ignores the rest (Ma, Tromp and Li,
"PatternHunter", 2002). The masks are chosen so that, wherever the allowed substitutions fall in a
window, at least one seed covers only unchanged tokens. Joining both sides on the seed therefore
finds every such window, and each candidate is then verified against its surrounding tokens.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gamekin.functions.text import split_into_words
from gamekin.llm.documents import (
    DOC_KEY,
    ordinal_to_doc_id,
    indices,
    pack_keyed_rows,
    select_keyed_texts,
    let,
    apply_bloom_filter,
    text_or_empty,
)
from gamekin.operators.skew import join_skewed
from gamekin.sources.workspace import materialize, stored


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: `window` tokens of an item, with at most `substitutions` replaced.

    Tokens are lower-cased runs of letters and digits. An item shorter than the window must match
    exactly and in full, and one shorter than every mask is ignored as insufficient evidence.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        seeds = [
            {start + pos for pos in positions}
            for positions in self.mask_positions
            for start in range(self.window - positions[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in seeds):
                raise ValueError(
                    f"No mask finds a window with substitutions at {replaced}"
                )

    @property
    def mask_positions(self) -> list[list[int]]:
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlap between a document and a `benchmark` item (`item_id`, `text`).

    `start` and `item_start` are 0-based token offsets, and `n_tokens` spans from the first matching
    window to the end of the last at that alignment. Null and empty texts on either side never
    match. Duplicate rows on either side are reported once, and a null `item_id` is a valid id.
    """
    matches = _find_overlaps(select_keyed_texts(docs), benchmark, overlap)
    return matches.select(
        ordinal_to_doc_id().alias("doc_id"),
        "item_id",
        "start",
        "item_start",
        "n_tokens",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched `item_ids` and `longest_overlap`.

    Nulls, empty texts and duplicates are handled as in `find_benchmark_overlaps`. With an empty
    benchmark all rows are clean.
    """
    texts = select_keyed_texts(docs)
    aggs = collect_set("item_id").alias("item_ids"), F.max("n_tokens").alias("longest")
    contaminated = (
        _find_overlaps(texts, benchmark, overlap).groupBy(*DOC_KEY).agg(*aggs)
    )
    return join_skewed(texts.select(*DOC_KEY), contaminated, DOC_KEY, "left").select(
        ordinal_to_doc_id().alias("doc_id"),
        col("longest").isNotNull().alias("contaminated"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        zeroifnull("longest").alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that `flag_contaminated` considers clean, unchanged."""
    contaminated = _find_overlaps(select_keyed_texts(docs), benchmark, overlap).select(
        *DOC_KEY
    )
    return (
        pack_keyed_rows(docs).join(contaminated, DOC_KEY, "left_anti").select("row.*")
    )


@stored
def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    mask_length = lit([len(mask) for mask in overlap.masks])[col("mask")]
    item_seeds = materialize(
        _generate_seeds(
            benchmark.select("item_id", text_or_empty().alias("text")).distinct(),
            overlap,
        )
        .where(col("at") + mask_length <= size("tokens"))
        .select(
            "seed",
            "item_id",
            col("at").alias("item_at"),
            least(size("tokens"), lit(overlap.window)).alias("window"),
            _context(overlap).alias("item_context"),
        )
    )
    # Only the few seeds that pass the Bloom filter carry their context tokens into the join.
    candidates = (
        apply_bloom_filter(_generate_seeds(texts, overlap), item_seeds, ["seed"])
        .select(*DOC_KEY, "seed", "at", _context(overlap).alias("context"))
        .join(item_seeds, "seed")
    )
    window_start = col("at") - overlap.lead + col("offset")
    return (
        candidates.withColumn("offset", explode(_find_matching_windows(overlap)))
        .groupBy(*DOC_KEY, "item_id", (col("at") - col("item_at")).alias("shift"))
        .agg(
            F.min(window_start).alias("start"),
            F.max(window_start + col("window")).alias("stop"),
        )
        .select(
            *DOC_KEY,
            "item_id",
            "start",
            (col("start") - col("shift")).alias("item_start"),
            (col("stop") - col("start")).alias("n_tokens"),
        )
    )


def _generate_seeds(texts: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Generate one `seed` per `mask` and position (`at`), along with the text's hashed `tokens`."""
    tokens = transform(split_into_words("text"), lambda token: xxhash64(token))
    n_positions = size("tokens") - min(map(len, overlap.masks)) + 1
    seeds = [
        xxhash64(lit(mask_idx), *(get("tokens", col("at") + pos) for pos in positions))
        for mask_idx, positions in enumerate(overlap.mask_positions)
    ]
    return (
        texts.withColumn("tokens", tokens)
        .drop("text")
        .withColumn("at", explode(indices(n_positions)))
        .select("*", posexplode(array(*seeds)).alias("mask", "seed"))
    )


def _context(overlap: OverlapConfig) -> Column:
    """Return the tokens spanning all windows around a seed, null-padded outside the text."""
    offsets = range(-overlap.lead, overlap.window)
    return array(*(get("tokens", col("at") + offset) for offset in offsets))


def _find_matching_windows(overlap: OverlapConfig) -> Column:
    """Return the start offsets of the context windows that are within the mismatch limit."""
    max_mismatches = when(
        col("window") == overlap.window, overlap.substitutions
    ).otherwise(0)
    mismatches = zip_with(
        "context", "item_context", lambda left, right: (left != right).cast("int")
    )

    def filter_offsets(mismatch_flags: Column) -> Column:
        def is_match(offset: Column) -> Column:
            # A window that extends beyond either text sums to null.
            window_flags = F.slice(mismatch_flags, offset + 1, col("window"))
            return (
                aggregate(window_flags, lit(0), lambda acc, x: acc + x)
                <= max_mismatches
            )

        return F.filter(lit(list(range(overlap.lead + 1))), is_match)

    return let(mismatches, filter_offsets)
