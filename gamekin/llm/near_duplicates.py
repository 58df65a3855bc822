"""Near-duplicate document clustering by weighted Jaccard similarity of shingle bags (multisets).

1. Split each document's BagMinHash signature into LSH bands, and deduplicate identical bags.
2. Bucket the bags by band hash and verify each against its bucket's most central bag. This connects
   a dense cluster of near duplicates with about one comparison per member, regardless of its size.
3. Where a bucket still spans several clusters, use a prefix filter to find all remaining candidate
   pairs among their members, and verify those too. This recovers any edges that step 2 missed.

Edges are always verified on the full bags. The only possible error is a false negative, when a
similar pair shares no band.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    row_number,
    struct,
    xxhash64,
)

from gamekin.llm.bag_minhash import compute_signatures
from gamekin.llm.documents import (
    DOC_KEY,
    ordinal_to_doc_id,
    join_with_bloom_filter,
    pack_keyed_rows,
    select_keyed_texts,
)
from gamekin.llm.words import (
    GOLDEN_GAMMA,
    CHUNK_BYTES,
    Words,
    counts_to_offsets,
    expand_group_indices,
    pieces,
    find_run_starts,
    mix64,
    hash_windows,
)
from gamekin.operators.graph import connected_components
from gamekin.operators.skew import top_k_per_group, join_skewed
from gamekin.sources.workspace import materialize, stored

# Number of shingle hash bits kept. The other bits hold the row index while a chunk is sorted.
_SHINGLE_BITS = 50
# Prevents rounding errors from dropping a pair that is exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A shingle is `shingle_words` consecutive lowercase words, or all words of a shorter text. With
    the defaults, the false negative rate is 1 in 17,000 for a pair at the threshold, and 1 in 3.8
    million at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each row's `DOC_KEY`, a 128-bit digest of its `bag`, and its hashed LSH `bands`."""
        for chunk in pieces(batches, n_bytes=CHUNK_BYTES // 4):
            row_indices, shingles = self._shingles(chunk)
            digests = np.add.reduceat(
                np.stack([shingles, mix64(shingles)]), find_run_starts(row_indices), 1
            )
            signature_size = self.bands * self.band_size
            signatures = compute_signatures(
                *_counted(row_indices, shingles), len(chunk), signature_size
            )
            positional_hashes = mix64(
                signatures | np.arange(signature_size, dtype=np.uint64) << 32
            )
            band_hashes = (
                positional_hashes.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
            )
            offsets = np.arange(len(chunk) + 1) * self.bands
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in DOC_KEY},
                    "bag": pa.array(map(bytes, digests.T.copy()), pa.binary()),
                    "bands": pa.ListArray.from_arrays(offsets, band_hashes),
                }
            )

    def bags(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each `bag` as a set of `shingles`, numbering repeats to keep them distinct."""
        for chunk in pieces(batches):
            row_indices, shingles = self._shingles(chunk)
            _, hashes, counts = _counted(row_indices, shingles)
            hash_indices, occurrence_indices = expand_group_indices(counts)
            occurrence_hashes = (
                hashes[hash_indices]
                + occurrence_indices.astype(np.uint64) * GOLDEN_GAMMA
            ).view(np.int64)
            shingle_sets = pa.ListArray.from_arrays(
                np.append(find_run_starts(row_indices), len(row_indices)),
                occurrence_hashes,
            )
            yield pa.record_batch({"bag": chunk["bag"], "shingles": shingle_sets})

    def _shingles(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every shingle. Short texts are padded to one shingle."""
        words = Words.of(pc.utf8_lower(chunk["text"]))
        padded_lengths = np.maximum(words.counts, self.shingle_words)
        pad_positions = np.repeat(words.bounds[1:], padded_lengths - words.counts)
        window_hashes = hash_windows(
            np.insert(words.hashes(), pad_positions, GOLDEN_GAMMA), self.shingle_words
        )
        row_indices, starts = expand_group_indices(
            padded_lengths - self.shingle_words + 1
        )
        return (
            row_indices,
            window_hashes[counts_to_offsets(padded_lengths)[row_indices] + starts],
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its cluster's `class_id` and `class_size` in rows, and `kept`.

    A cluster is a connected component of similar pairs. Its earliest document is marked `kept` and
    provides the cluster ID. Null, empty and blank texts are duplicates of each other. Duplicate
    rows get the same result, and distinct rows sharing a `doc_id` are ordered by text hash.
    """
    return _assign_clusters(select_keyed_texts(docs), similarity).select(
        ordinal_to_doc_id().alias("doc_id"),
        ordinal_to_doc_id("first.ordinal").alias("class_id"),
        "class_size",
        (struct(*DOC_KEY) == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the earliest document of each `cluster_near_duplicates` cluster, as one unchanged row.

    If that document has several rows, keep the one whose columns sort first when cast to a string.
    """
    clusters = _assign_clusters(select_keyed_texts(docs), similarity)
    duplicate_keys = clusters.where(struct(*DOC_KEY) != col("first")).select(*DOC_KEY)
    keyed_rows = pack_keyed_rows(docs).withColumn(
        "rest", col("row").dropFields("text").cast("string")
    )
    return (
        top_k_per_group(keyed_rows, DOC_KEY, ["rest"], 1)
        .join(duplicate_keys, DOC_KEY, "left_anti")
        .select("row.*")
    )


@stored
def _assign_clusters(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `DOC_KEY` with its cluster's `first` document key and `class_size`."""
    sketches = materialize(
        texts.mapInArrow(
            similarity.sketches,
            "ordinal bigint, text_hash bigint, bag binary, bands array<bigint>",
        )
    )
    distinct_bags = materialize(
        sketches.groupBy("bag").agg(
            F.min(struct(*DOC_KEY)).alias("first"),
            count("*").alias("class_size"),
            first("bands").alias("bands"),
        )
    )
    bucket_members = _get_bucket_members(distinct_bags)
    candidate_keys = materialize(
        distinct_bags.join(bucket_members, "bag", "left_semi").select("bag", "first.*")
    )
    bags = materialize(
        join_with_bloom_filter(texts, candidate_keys, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .mapInArrow(similarity.bags, "bag binary, shingles array<bigint>")
    )
    centre_edges = _verify_pairs(
        _pair_with_centres(bucket_members), bags, similarity.threshold
    )
    unresolved_bags = _find_unresolved_bags(
        bucket_members, _find_components(centre_edges), bags
    )
    remaining_edges = _verify_pairs(
        _generate_candidate_pairs(unresolved_bags, similarity.threshold),
        bags,
        similarity.threshold,
    )

    clustered_bags = _with_components(
        distinct_bags.drop("bands"),
        _find_components(centre_edges.unionByName(remaining_edges)),
    )
    cluster_stats = clustered_bags.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("class_size").alias("class_size")
    )
    clusters_by_bag = join_skewed(
        clustered_bags.select("bag", "component"), cluster_stats, ["component"]
    )
    return sketches.join(clusters_by_bag, "bag").select(*DOC_KEY, "first", "class_size")


def _counted(
    row_indices: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and count of each row's distinct shingles."""
    packed_keys = np.sort(
        row_indices.view(np.uint64) << _SHINGLE_BITS | shingles >> (64 - _SHINGLE_BITS)
    )
    run_starts = find_run_starts(packed_keys)
    hashes = mix64(packed_keys[run_starts] << (64 - _SHINGLE_BITS))
    return row_indices[run_starts], hashes, np.diff(run_starts, append=len(packed_keys))


def _get_bucket_members(distinct_bags: DataFrame) -> DataFrame:
    """List each `bag` in each shared `bucket`, with its shared buckets' total size as `centrality`."""
    bucket_entries = distinct_bags.select("bag", explode("bands").alias("bucket"))
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket").count().where("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("bag")).alias("centrality")
    return materialize(
        join_with_bloom_filter(bucket_entries, shared_buckets, ["bucket"]).select(
            "bucket", "bag", centrality
        )
    )


def _pair_with_centres(bucket_members: DataFrame) -> DataFrame:
    centres = bucket_members.groupBy("bucket").agg(
        F.max(struct("centrality", "bag")).alias("centre")
    )
    return join_skewed(bucket_members, centres, ["bucket"]).selectExpr(
        "bag", "centre.bag AS other"
    )


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return (`bag`, `other`) pairs meeting the Jaccard `threshold` as (`source`, `target`) edges."""
    intersection_size = F.size(array_intersect("shingles", "other_shingles"))
    total_size = F.size("shingles").cast("bigint") + F.size("other_shingles")
    return materialize(
        pairs.where(col("bag") != col("other"))
        .distinct()
        .join(bags.toDF("other", "other_shingles"), "other")
        .join(bags, "bag")
        .where(
            intersection_size * (1 + threshold) >= total_size * threshold - _TOLERANCE
        )
        .select(col("bag").alias("source"), col("other").alias("target"))
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges, []).withColumnRenamed("node", "bag"))


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    component = coalesce("component", "bag")
    return df.join(components, "bag", "left").withColumn("component", component)


def _find_unresolved_bags(
    bucket_members: DataFrame, components: DataFrame, bags: DataFrame
) -> DataFrame:
    """Return the `bags` that share a bucket with another component, along with their `component`."""
    labelled_members = materialize(
        _with_components(bucket_members.select("bucket", "bag"), components)
    )
    bucket_flags = labelled_members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("mixed")
    )
    unresolved_members = join_skewed(
        labelled_members, bucket_flags.where("mixed"), ["bucket"], "left_semi"
    )
    return materialize(
        bags.join(unresolved_members.select("bag", "component").distinct(), "bag")
    )


def _generate_candidate_pairs(bags: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate (`bag`, `other`) pairs covering all similar pairs across components.

    The prefix filter orders each bag's shingles rarest first. Two bags share nothing before their
    first common shingle, so its position bounds their overlap, and hence the size of a matching
    bag, stored as `reach` (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
    detection", 2008). Shingles from common boilerplate sort last and fall outside the prefix.
    """
    size = col("size")
    max_match_size = col("reach")
    postings = bags.select(
        "bag", F.size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    # A shingle unique to one component cannot produce a pair, so it is treated as sorting first.
    shared_shingles = materialize(
        bags.select(
            xxhash64("component").alias("owner"), explode("shingles").alias("shingle")
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("count"),
            (F.min("owner") != F.max("owner")).alias("is_spread"),
        )
        .where("is_spread")
    )
    n_remaining = row_number().over(
        Window.partitionBy("bag").orderBy(desc("count"), "shingle")
    )
    prefixes = materialize(
        join_with_bloom_filter(postings, shared_shingles, ["shingle"])
        .withColumn(
            "reach",
            floor((n_remaining * (1 + threshold) + _TOLERANCE) / threshold) - size,
        )
        .where(max_match_size >= threshold * size - _TOLERANCE)
        .join(bags.select("bag", "component"), "bag")
        .select("shingle", "bag", "component", "size", "reach")
    )
    # Avoid generating pairs within a shingle's largest component only to filter them out later.
    shingle_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.min("size").alias("least"),
        )
    )
    candidates = materialize(
        join_skewed(prefixes, shingle_stats, ["shingle"])
        .where(max_match_size >= col("least"))
        .select(
            *prefixes.columns,
            (col("component") != col("largest.component")).alias("asks")
        )
    )
    other_candidates = candidates.select("shingle", struct("*").alias("other"))
    return (
        candidates.where("asks")
        .join(other_candidates, "shingle")
        .where(~col("other.asks") | (col("component") < col("other.component")))
        .where((col("other.size") <= max_match_size) & (size <= col("other.reach")))
        .select("bag", col("other.bag").alias("other"))
    )
