"""Find near-duplicate sets with MinHash locality-sensitive hashing (Broder, 1997)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    sha2,
    size,
    sort_array,
    sqrt,
    to_json,
    xxhash64,
)

from gamekin.functions.distances import SearchConfig
from gamekin.operators.lists import explode_to_pairs, deduplicate_pairs
from gamekin.operators.skew import join_skewed
from gamekin.operators.tiles import Grid, bulk
from gamekin.session import task_count
from gamekin.sources.workspace import materialize

# Number of hashes that must all match for two sets to share a bucket, and the accepted
# false-negative rate for a pair exactly at the threshold.
_HASHES_PER_BAND = 5
_MISS_PROBABILITY = 1e-4
# Buckets are tiny, so several are compared together in a cell of about this many sets.
_SETS_PER_CELL = 256
# Number of IDs with an identical set that a task pairs with other IDs at a time.
_IDS_PER_CHUNK = 256

_SPACE = ["space"]


def find_similar_set_pairs(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Find pairs `id1` < `id2` whose `items` have a Jaccard similarity of at least `min_jaccard`.

    `items` holds distinct 64-bit hashes. Identical sets are deduplicated before the search and
    always matched. Other pairs have a very small chance of being missed. `n_shared` and `jaccard`
    are exact.
    """
    sets = sets.select("id", sort_array("items").alias("terms"))
    sets = materialize(sets.withColumn("digest", sha2(to_json("terms"), 256)))
    set_groups = sets.groupBy("digest").agg(
        F.min("id").alias("kind"), ceil(count("*") / _IDS_PER_CHUNK).alias("pieces")
    )
    all_sets = materialize(
        join_skewed(sets, set_groups, ["digest"]).withColumn("space", lit(0))
    )
    deduped = all_sets.where(col("id") == col("kind"))

    self_pairs = deduped.select(
        "id", col("id").alias("neighbour"), lit(0.0).alias("distance")
    )
    pairs = (
        _find_candidate_pairs(deduped, min_jaccard)
        .select(*self_pairs.columns)
        .unionByName(self_pairs)
    )
    left = deduped.select("id", size("terms").alias("size1"))
    right = deduped.select("id", size("terms"), "pieces").toDF(
        "neighbour", "size2", "pieces"
    )
    total_size = col("size1") + col("size2")
    n_differing = rint(col("distance") ** 2)
    matches = (
        pairs.join(left, "id")
        .join(right, "neighbour")
        .withColumn("n_shared", ((total_size - n_differing) / 2).cast("bigint"))
        .withColumn("jaccard", col("n_shared") / (total_size - col("n_shared")))
        .where(col("jaccard") >= min_jaccard)
    )
    return _expand_to_id_pairs(matches, all_sets)


def _find_candidate_pairs(distinct_sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Find pairs of sets that share an LSH bucket and may reach `min_jaccard`.

    `distance` is the Euclidean distance between the sets as binary vectors.
    """
    collision_prob = min(min_jaccard**_HASHES_PER_BAND, 1 - _MISS_PROBABILITY)
    n_bands = math.ceil(math.log(_MISS_PROBABILITY) / math.log(1 - collision_prob))
    vectors = distinct_sets.select(
        *_SPACE,
        "id",
        "terms",
        array_repeat(lit(1.0), size("terms")).alias("weights"),
        sqrt(size("terms") * (1 / min_jaccard - 1) + 0.01).alias("radius"),
    )
    min_hashes = [
        F.min(xxhash64("term", "band", lit(seed))) for seed in range(_HASHES_PER_BAND)
    ]
    buckets = materialize(
        vectors.repartition(task_count(distinct_sets.sparkSession), "id")
        .select(*_SPACE, "id", bulk(), explode("terms").alias("term"))
        .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .groupBy(*_SPACE, "id", "bulk", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
    )
    shared_buckets = materialize(
        buckets.groupBy("bucket").count().where(col("count") > 1)
    )
    n_cells = (shared_buckets.agg(F.sum("count")).first()[0] or 0) // _SETS_PER_CELL + 1
    members = materialize(
        buckets.join(shared_buckets, "bucket", "left_semi")
        .select(*_SPACE, "id", "bulk", pmod("bucket", lit(n_cells)).alias("cell"))
        .distinct()
    )
    lists = Grid(members, members, _SPACE).search(SearchConfig(), (vectors, vectors))
    return deduplicate_pairs(explode_to_pairs(lists), _SPACE)


def _expand_to_id_pairs(matches: DataFrame, all_sets: DataFrame) -> DataFrame:
    """Expand matches between deduplicated sets into ID pairs, salting sets with many duplicates."""
    salt = pmod(xxhash64("id"), col("pieces"))
    right_ids = all_sets.select("kind", salt, "id").toDF("neighbour", "piece", "id2")
    return (
        matches.withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
        .join(all_sets.select("kind", "id").toDF("id", "id1"), "id")
        .repartition(task_count(all_sets.sparkSession), "neighbour", "piece")
        .join(right_ids, ["neighbour", "piece"])
        .where(col("id1") < col("id2"))
        .select("id1", "id2", "n_shared", "jaccard")
    )
