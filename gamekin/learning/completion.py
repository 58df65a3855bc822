"""Basket completion: recommend co-occurring items, such as additional tags for a game."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    inline,
    lit,
    nth_value,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from gamekin.operators.itemsets import frequent_itemsets
from gamekin.operators.skew import top_k_per_group, add_row_number
from gamekin.session import settings_applied, task_count
from gamekin.sources.tables import OrcTable
from gamekin.sources.workspace import materialize, stored, temporary_tables

# Smoothing pseudo-count added to each item's basket count to down-weight rare items.
_PRIOR_BASKETS = 5
# Associations read per item in the first iteration, and the growth factor for later iterations.
_FIRST_DEPTH, _DEEPENING = 48, 8
_SCORE_DECIMALS = 9
# Baskets are scored in chunks of about this many items.
_CHUNK_ITEMS = 200_000
# Allows tables co-partitioned by chunk to be joined on additional keys without another shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_BASKET_ITEM_KEY = ["basket", "item"]
_BASKET = ["chunk", "basket"]
_HINT = ["chunk", "known"]


class BasketCompletionModel:
    """A co-occurrence model stored in two tables, trained on distinct (`basket`, `item`) rows.

    `associations` holds every ordered pair of co-occurring items. Its `strength` is the squared,
    smoothed probability of `item` given `known`, so one strong association outweighs many weak
    ones. `popularity` ranks all items and is the fallback for baskets with too few associations.
    """

    def __init__(self, spark: SparkSession, database: str):
        self.associations = OrcTable(spark, f"{database}.associations")
        self.popularity = OrcTable(spark, f"{database}.popularity")

    @temporary_tables()
    def fit(self, baskets: DataFrame) -> None:
        """Fit on materialized baskets, overwriting the stored model."""
        item_counts, pair_counts = frequent_itemsets(
            baskets, least_baskets=1, most_items=2
        )
        forward_pairs = pair_counts.toDF("known", "item", "n_both")
        directed_pairs = forward_pairs.unionByName(
            pair_counts.toDF("item", "known", "n_both")
        )
        strength = (col("n_both") / (col("n_known") + _PRIOR_BASKETS)) ** 2
        self.associations.overwrite(
            add_row_number(directed_pairs, ["known"], [desc("n_both"), "item"], "place")
            .join(item_counts.toDF("known", "n_known"), "known")
            .select("known", "item", strength.alias("strength"), "place")
        )
        counts = item_counts.toDF("item", "count").withColumn("all", lit(0))
        ranked = add_row_number(counts, ["all"], [desc("count"), "item"], "place")
        self.popularity.overwrite(ranked.select("item", "place"))

    @stored
    def propose(self, baskets: DataFrame, k: int, ties: Column) -> DataFrame:
        """Return the top `k` items missing from each basket, ranked in `rn` by descending `score`.

        A score is the sum of the strengths from all of the basket's items. `ties` breaks ties.
        Each chunk of baskets receives the associations it needs once and aggregates them locally,
        which avoids shuffling a row per basket and association.
        """
        with settings_applied(baskets.sparkSession, COPARTITIONED_JOIN_CONF):
            return self._proposals(baskets, k, [desc("score"), ties])

    def _proposals(self, baskets: DataFrame, k: int, order: list[Column]) -> DataFrame:
        cores = baskets.sparkSession.sparkContext.defaultParallelism
        n_chunks = (baskets.count() // (_CHUNK_ITEMS * cores) + 1) * cores
        repartition = partial(_repartition_by_chunk, n_chunks)
        chunk = pmod(F.hash("basket"), lit(n_chunks))
        antecedents = baskets.select(chunk, "basket", "item").toDF(*_BASKET, "known")
        candidates = self._contenders(antecedents, k, n_chunks)
        pairs = repartition(candidates).join(
            repartition(antecedents).hint("shuffle_hash"), _BASKET
        )
        rules = pairs.select(*_HINT, "item").distinct()
        rules = materialize(
            rules.join(self.associations.read().drop("place"), ["known", "item"])
        )
        scored = (
            pairs.join(repartition(rules).hint("shuffle_hash"), [*_HINT, "item"])
            .groupBy(*_BASKET, "item")
            .agg(F.round(F.sum("strength"), _SCORE_DECIMALS).alias("score"))
        )
        scored = materialize(top_k_per_group(scored, _BASKET, order, k).drop("chunk"))

        # A basket of n items lacks at least `k` of the n + `k` most popular items.
        fallback = (
            baskets.groupBy("basket")
            .count()
            .join(scored.where(col("rn") == k), "basket", "left_anti")
            .withColumn("place", explode(sequence(lit(1), col("count") + k)))
            .join(self.popularity.read(), "place")
            .select(*_BASKET_ITEM_KEY, (-1.0 * col("place")).alias("score"))
            .join(
                baskets.unionByName(scored.select(*_BASKET_ITEM_KEY)),
                _BASKET_ITEM_KEY,
                "left_anti",
            )
        )
        combined = scored.drop("rn").unionByName(fallback)
        return top_k_per_group(combined, ["basket"], order, k).select(
            "basket", "rn", "item", "score"
        )

    def _contenders(self, antecedents: DataFrame, k: int, n_chunks: int) -> DataFrame:
        """Return a small candidate set per basket that is guaranteed to contain its top `k` items.

        Only each item's strongest associations are read. The first unread one gives an upper bound
        on what any of the rest can contribute (Fagin, Lotem and Naor, "Optimal aggregation
        algorithms for middleware", 2001). Unresolved baskets are retried at a greater depth.
        """
        associations = self.associations.read()
        depth = _FIRST_DEPTH
        results = []
        repartition = partial(_repartition_by_chunk, n_chunks)
        strength = col("strength")
        while not results or not antecedents.isEmpty():
            within_depth = col("place") <= depth
            lookup_keys = materialize(antecedents.select(*_HINT).distinct())
            top_rules = materialize(
                associations.where(col("place") <= depth + 1)
                .join(lookup_keys.select("known").distinct(), "known")
                .groupBy("known")
                .agg(
                    collect_list(when(within_depth, struct("item", strength))).alias(
                        "head"
                    ),
                    F.max(when(~within_depth, strength)).alias("rest"),
                )
            )
            # Each item also emits itself with a null strength to mark it as already in the basket.
            self_entry = expr("struct(known AS item, double(NULL) AS strength)")
            entries = concat(array(self_entry), coalesce("head", array()))
            tail_bound = zeroifnull("rest")
            in_basket = col("own_rest").isNotNull()
            lower_bound = when(~in_basket, col("total"))
            rank_window = Window.partitionBy(*_BASKET).orderBy(desc("least"))
            full_window = rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            threshold = (
                zeroifnull(nth_value("least", k).over(full_window))
                - 10.0**-_SCORE_DECIMALS
            )
            is_resolved = (col("unread") == 0) | (col("unread") < col("bar"))
            can_reach_top_k = col("least") + col("unread") - col("counted") >= col(
                "bar"
            )
            pruned = materialize(
                repartition(antecedents)
                .join(
                    repartition(lookup_keys.join(top_rules, "known")).hint(
                        "shuffle_hash"
                    ),
                    _HINT,
                    "left",
                )
                .select(*_BASKET, "rest", inline(entries))
                .groupBy(*_BASKET, "item")
                .agg(
                    F.sum(strength).alias("total"),
                    F.sum(tail_bound).alias("counted"),
                    F.sum(when(strength.isNull(), tail_bound)).alias("own_rest"),
                )
                .withColumn("least", lower_bound)
                .withColumns(
                    {"unread": F.sum("own_rest").over(full_window), "bar": threshold}
                )
                .where(when(is_resolved, can_reach_top_k).otherwise(in_basket))
                .select(*_BASKET, "item", in_basket.alias("is_own"))
            )
            results.append(pruned.where(~col("is_own")).drop("is_own"))
            antecedents = pruned.where("is_own").select(
                *_BASKET, col("item").alias("known")
            )
            depth *= _DEEPENING
        return reduce(DataFrame.union, results)


def _repartition_by_chunk(n_chunks: int, rows: DataFrame) -> DataFrame:
    """Repartition by `chunk` so joins and aggregations whose keys include it avoid a shuffle."""
    return rows.repartition(max(n_chunks, task_count(rows.sparkSession)), "chunk")


def compute_recall(expected: DataFrame, recommendations: DataFrame) -> float | None:
    """Return the fraction of `expected` rows that were recommended, or None if it has no rows."""
    joined = expected.join(recommendations, expected.columns, "left")
    return joined.agg(avg(col("rn").isNotNull().cast("int"))).first()[0]
