"""An index that prunes the candidates each query has to be compared with.

A space's terms are split into a few common ones and the many rare ones. `head` is the L2 norm of a
vector's rare terms and `tail` that of its common terms. Pairs are compared in two kinds of cells:

* *Shards* cover the pairs that share a rare term. Each such term belongs to one shard, and a vector
  is replicated to the shards of its terms. Co-occurring terms get the same shard, which keeps
  replication low.
* *Bands* cover all other pairs. Without a shared rare term,

      |a - b|^2  >=  head(a)^2 + head(b)^2 + (tail(a) - tail(b))^2,

  and the head dominates a TF-IDF vector's norm. So candidates are sorted by head and split into
  bands, and a query probes only the first few. Each bonus group has its own bands, which its
  members search with a larger radius.

Filtering by rare terms and norms follows Bayardo, Ma and Srikant (WWW 2007) and Anastasiu and
Karypis (ICDE 2014). A vector that would be replicated to too many shards is left unsharded; its
distances are bounded below by the difference of the full norms instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    pmod,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from gamekin.functions.distances import SearchConfig
from gamekin.functions.numbers import DECIMALS, round_fast, l2_norm
from gamekin.operators.skew import top_k_per_group, join_skewed, add_row_number
from gamekin.operators.tiles import (
    KIND_HASH_EXPR,
    Sizes,
    bulk,
    empty_groups,
    with_optional_columns,
)
from gamekin.sources.workspace import materialize

# A term is common if its document frequency exceeds both this multiple of the square root of the
# space's candidate count and this fraction of a tile. All pairs sharing a rare term are compared.
_COMMON_ROOTS = 5
_COMMON_SHARE_OF_TILE = 0.1
# Target shard size, as a fraction of a tile.
_SHARD_SHARE = 0.2
# A vector may always be replicated to this many shards.
_FEW_SHARDS = 24
# The first band nearly fills a tile. Later bands grow at this rate to keep the band count low.
_FIRST_BAND_SHARE = 0.9
_BAND_GROWTH = 0.25


class TermIndex:
    """Assigns candidates to cells, and queries to the cells they have to probe.

    `scan_copies` is a query's replication factor without an index. Methods take the `radii` found
    so far, as rows of space, `id` and `radius`, and use the smallest radius for each query.

    Attributes:
        shards, bands: The candidates assigned to each kind of cell.
    """

    def __init__(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        config: SearchConfig,
        space: Sequence[str],
        scan_copies: int,
    ):
        self._search, self._space = config, list(space)
        self._item = ["id", *space]
        self._term = ["term", *space]
        self._list = ["group", *space]
        self._tile_rows = Sizes.of(queries.sparkSession).tile_rows
        self._most_shards = max(_FEW_SHARDS, scan_copies)

        self._common = materialize(self._common_terms(candidates))
        self._leaders = materialize(self._term_leaders(candidates))
        members = materialize(self._outlines(candidates))
        self._queries = (
            members if queries is candidates else materialize(self._outlines(queries))
        )
        if config.k:
            # A candidate that ranks behind k + 1 of its duplicates can never be in a top-k list.
            tie_breakers = [desc("id") if config.larger_id_first else asc("id")]
            members = materialize(
                top_k_per_group(members, ["kind", *space], tie_breakers, config.k + 1)
            )

        load = F.sum(size("leaders") * col("bulk")) / (_SHARD_SHARE * self._tile_rows)
        shard_counts = members.groupBy(*space).agg((floor(load) + 1).alias("n_shards"))
        self._shard_counts = materialize(shard_counts)
        self.bands = materialize(self._in_bands(members))
        global_first_band = self.bands.where((col("band") == 0) & (size("group") == 0))
        remaining = members.join(global_first_band, self._item, "left_anti")
        self.shards = materialize(self._in_shards(remaining))

    def leave_out_queries(self, ids: DataFrame) -> None:
        """Exclude the queries that match `ids` on space and `id` from further probes."""
        self._queries = materialize(self._queries.join(ids, self._item, "left_anti"))

    def first_band_visits(self) -> DataFrame:
        """Return probes of the candidates with the smallest heads, at least k + 1 if available."""
        probes = self._in_lists(self._queries)
        return probes.select(*self._item, "bulk", "groups", _band_cell(lit(0)))

    def shard_visits(self, radii: DataFrame | None = None) -> DataFrame:
        """Return probes of the remaining candidates that share a rare term with each query."""
        return self._in_shards(self._with_radius(radii), "radius")

    def later_band_visits(self, radii: DataFrame | None = None) -> DataFrame:
        """Return probes of every later band that may contain a neighbour not found in a shard."""
        bound_aggs = [
            agg_func(name).alias(f"{prefix}_{name}")
            for name in ("head", "tail", "length")
            for prefix, agg_func in (("least", F.min), ("most", F.max))
        ]
        bands = self.bands.where(col("band") > 0)
        bands = bands.groupBy(
            *self._list, "band", "cell", col("sharded").alias("all_sharded")
        )

        def offset_from_range(name: str) -> Column:
            value = col(name)
            return value - greatest(
                col(f"least_{name}"), least(value, col(f"most_{name}"))
            )

        head_tail_bound = sqrt(
            col("head") ** 2 + col("least_head") ** 2 + offset_from_range("tail") ** 2
        )
        sharded_bound = when(col("sharded") & col("all_sharded"), head_tail_bound)
        probes = self._in_lists(self._with_radius(radii))
        return (
            join_skewed(probes, bands.agg(*bound_aggs), self._list)
            .where(
                greatest(sharded_bound, F.abs(offset_from_range("length")))
                <= self._reach()
            )
            .select(*self._item, "bulk", "groups", "radius", "band", "cell")
            .distinct()
        )

    def _with_radius(self, radii: DataFrame | None) -> DataFrame:
        max_radius = float(self._search.radius)
        if radii is None:
            return self._queries.withColumn("radius", lit(max_radius))
        min_radii = radii.groupBy(*self._item).agg(F.min("radius").alias("radius"))
        return self._queries.join(min_radii, self._item, "left").fillna(
            {"radius": max_radius}
        )

    def _reach(self) -> Column:
        """Return the largest pre-bonus Euclidean distance within the radius for the row's group."""
        n_bonuses = size("groups" if self._search.additive else "group")
        max_distance = col("radius") + self._search.bonus * n_bonuses + 10.0**-DECIMALS
        if self._search.cosine:
            max_distance = sqrt(2 * greatest(max_distance, lit(0.0)))
        # Add a tolerance: tails are square roots of differences and can lose half their precision.
        return max_distance + 1e-6 * (F.abs(max_distance) + col("length"))

    def _entries(self, vectors: DataFrame) -> DataFrame:
        entries = arrays_zip(col("terms").alias("term"), col("weights").alias("weight"))
        return vectors.select(*self._item, inline(entries))

    def _rare_entries(self, vectors: DataFrame) -> DataFrame:
        return self._entries(vectors).join(self._common, self._term, "left_anti")

    def _common_terms(self, candidates: DataFrame) -> DataFrame:
        """Return the terms that occur in too many candidates for an all-pairs comparison."""
        min_threshold = lit(_COMMON_SHARE_OF_TILE * self._tile_rows)
        threshold = greatest(_COMMON_ROOTS * sqrt(count("*")), min_threshold)
        limits = candidates.groupBy(*self._space).agg(threshold.alias("most"))
        doc_freqs = self._entries(candidates).groupBy(*self._term).count()
        common = join_skewed(doc_freqs, limits, self._space).where(
            col("count") > col("most")
        )
        return common.select(*self._term)

    def _term_leaders(self, candidates: DataFrame) -> DataFrame:
        """Map each rare term to its `leader`: the most frequent first rare term of its vectors."""
        first_term = F.min("term").over(Window.partitionBy(*self._item))
        count_then_hash = col("count") + col("leader") / 2.0**65
        return (
            self._rare_entries(candidates)
            .withColumn("leader", first_term)
            .groupBy(*self._term, "leader")
            .count()
            .groupBy(*self._term)
            .agg(max_by("leader", count_then_hash).alias("leader"))
        )

    def _outlines(self, vectors: DataFrame) -> DataFrame:
        """Summarize each vector: its norms, whether it is `sharded`, and if so its `leaders`."""
        heads = (
            self._rare_entries(vectors)
            .join(self._leaders, self._term, "left")
            .groupBy(*self._item, "leader")
            .agg(F.sum(col("weight") * col("weight")).alias("square"))
            .repartition(*self._item)
            .groupBy(*self._item)
            .agg(
                sqrt(F.sum("square")).alias("head"),
                collect_list("leader").alias("leaders"),
            )
        )
        metadata = with_optional_columns(vectors).select(
            *self._item,
            "groups",
            bulk(),
            expr(KIND_HASH_EXPR),
            l2_norm().alias("length"),
        )
        leaders = coalesce("leaders", array())
        head = coalesce("head", lit(0.0))
        is_sharded = size(leaders) <= self._most_shards
        return metadata.join(heads, self._item, "left").withColumns(
            {
                "head": head,
                "tail": sqrt(greatest(col("length") ** 2 - head**2, lit(0.0))),
                "sharded": is_sharded,
                "leaders": when(is_sharded, leaders).otherwise(array()),
            }
        )

    def _in_shards(self, summaries: DataFrame, *extra_cols: str) -> DataFrame:
        """Explode each vector to one row per shard `cell` that its leaders hash to."""
        shards = transform(
            "leaders", lambda term: pmod(xxhash64(term), col("n_shards"))
        )
        return summaries.join(self._shard_counts, self._space).select(
            *self._item,
            "bulk",
            *extra_cols,
            explode(array_distinct(shards)).alias("cell"),
        )

    def _in_bands(self, summaries: DataFrame) -> DataFrame:
        """Assign each candidate a `band` and `cell` in the global list and in each group's list."""
        head = round_fast(col("head"))
        norm = round_fast(col("length"))
        sort_keys = [when(col("sharded"), head).otherwise(norm), norm, "id"]
        ranked = add_row_number(
            self._in_lists(summaries), self._list, sort_keys, "place"
        )
        first_band_size = max(
            _FIRST_BAND_SHARE * self._tile_rows, (self._search.k or 0) + 1
        )
        growth_factor = 1 + _BAND_GROWTH * (col("place") - 0.5) / first_band_size
        band = floor(log(growth_factor) / math.log(1 + _BAND_GROWTH))
        output_cols = ["id", *self._list, "bulk", "sharded", "head", "tail", "length"]
        return ranked.select(*output_cols, band.alias("band"), _band_cell(band))

    def _in_lists(self, summaries: DataFrame) -> DataFrame:
        """Explode each vector to one row per bonus `group`, plus an empty one for the global list.

        The global list applies no bonus: a pair that earns one is also compared in its group.
        """
        if not self._search.bonus:
            return summaries.withColumn("group", empty_groups())
        group_keys = transform("groups", lambda group: array(group))
        exploded = summaries.withColumn(
            "group", explode(array_prepend(group_keys, empty_groups()))
        )
        effective_groups = when(size("group") > 0, col("groups")).otherwise(
            empty_groups()
        )
        return exploded.withColumn("groups", effective_groups)


def _band_cell(band: Column) -> Column:
    return xxhash64("group", band.cast("bigint")).alias("cell")
