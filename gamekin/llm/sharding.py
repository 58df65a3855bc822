"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the documents whose hashed ids share a bit prefix. Only a bucket over the size limit
is split on the next bit, so when the corpus grows, all other shards keep their names and documents.
The directory is a table indexed by hash prefix. Levels are added only under the prefixes that need
them, so a few deep buckets do not repeatedly double its size.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from gamekin.llm.documents import text_or_empty
from gamekin.operators.skew import join_skewed
from gamekin.session import STEP_SETTINGS, settings_applied, task_count
from gamekin.sources.workspace import materialize, stored

MAX_BYTES = 16 << 20
HASH_BITS = 63
# Extra prefix bits per level, beyond what evenly filled buckets would need.
_EXTRA_BITS = 4


class _DirectorySummary(NamedTuple):
    """A directory's prefix length per level, and its largest bucket and total sizes in bytes."""

    levels: list[int]
    largest: int
    total: int


def document_bytes() -> Column:
    """Return a row's size in bytes: its UTF-8 text plus a one-byte terminator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


@stored
def build_directory(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Map each occupied `level`-bit `prefix` to its bucket's `depth`, `bytes` and `largest` row size.

    A bucket is identified by the first `depth` bits of the prefix. It is the shallowest bucket that
    fits in `max_bytes`, or that holds a single id and so cannot be split.
    """
    row_bytes = document_bytes()
    pending = materialize(
        docs.groupBy(_hash_doc_id().alias("hash")).agg(
            F.sum(row_bytes).alias("bytes"),
            F.max(row_bytes).alias("largest"),
            lit(1).alias("n_ids"),
        )
    )
    bytes_to_split = pending.select(zeroifnull(F.sum("bytes"))).first()[0]
    level, directory = 0, None
    while bytes_to_split is not None:
        split_bits = (
            math.ceil(math.log2(max(bytes_to_split / max_bytes, 1))) + _EXTRA_BITS
        )
        depths = range(level, min(level + split_bits, HASH_BITS) + 1)
        level = depths[-1]
        pending = pending.withColumn(
            "prefix", _bit_prefix(col("hash"), HASH_BITS, lit(level))
        )
        entries = materialize(_entries(pending, depths, max_bytes))
        resolved = entries.where("fits").drop("fits")
        directory = resolved if directory is None else directory.unionByName(resolved)
        bytes_to_split = entries.where("NOT fits").select(F.max("bytes")).first()[0]
        pending = pending.join(entries.where("NOT fits"), "prefix", "left_semi")
    return directory


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Add a `shard` column with each row's shard name, replacing any existing `shard` column.

    A name is "h" followed by the bucket's bits. No shard exceeds `max_bytes`, as measured by
    `document_bytes`, except that an oversized row gets its own shard. Rows with the same `doc_id`,
    including null, share a shard. If they alone exceed the limit, they are split into overflow
    shards such as "h0110-2-0". Null texts are treated as empty.
    """
    return _assign_shards_with_summary(docs, max_bytes)[0]


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Write one Parquet file per shard from `assign_shards`, and return the rows as read back.

    Files are written to `<output_dir>/shard=<name>/*.parquet`. Fails if `output_dir` exists.
    """
    spark = docs.sparkSession
    sharded, summary = _assign_shards_with_summary(docs, max_bytes)
    n_partitions = max(task_count(spark), 2 * summary.total // max_bytes)
    sorted_rows = sharded.repartition(n_partitions, "shard").sortWithinPartitions(
        "shard", _hash_doc_id()
    )
    with settings_applied(spark, STEP_SETTINGS):
        sorted_rows.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return spark.read.schema(sharded.schema).parquet(output_dir)


def _hash_doc_id() -> Column:
    return shiftrightunsigned(xxhash64(col("doc_id").cast("bigint")), 64 - HASH_BITS)


def _bit_prefix(bits: Column, n_bits: int, prefix_length: Column) -> Column:
    return call_function("shiftright", bits, n_bits - prefix_length)


def _entries(id_stats: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Build directory entries, splitting buckets across all `depths` in one pass over `id_stats`.

    The sizes of the deepest prefixes are rolled up to all shallower depths. A prefix with no
    bucket that `fits` is returned at its full depth.
    """
    level = depths[-1]
    stat_cols = ["bytes", "n_ids", "largest"]
    agg_exprs = [
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.sum, F.sum, F.max), stat_cols)
    ]
    candidates = (
        id_stats.groupBy("prefix")
        .agg(*agg_exprs)
        .withColumn("depth", explode(sequence(lit(depths[0]), lit(level))))
        .withColumn("bucket", _bit_prefix(col("prefix"), level, col("depth")))
    )
    fits = (col("bytes") <= max_bytes) | (col("n_ids") == 1)
    buckets = (
        candidates.groupBy("depth", "bucket")
        .agg(*agg_exprs)
        .where(fits | (col("depth") == level))
    )
    return (
        join_skewed(candidates.drop(*stat_cols), buckets, ["depth", "bucket"])
        .groupBy("prefix")
        .agg(
            F.min(struct("depth", fits.alias("fits"), "bytes", "largest")).alias(
                "bucket"
            )
        )
        .select(lit(level).alias("level"), "prefix", "bucket.*")
    )


def _assign_shards_with_summary(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, _DirectorySummary]:
    directory = build_directory(docs, max_bytes)
    buckets = directory.withColumn(
        "prefix", _bit_prefix(col("prefix"), 0, expr("depth - level"))
    )
    agg_exprs = (
        collect_set("level"),
        zeroifnull(F.max("bytes")),
        zeroifnull(F.sum("bytes")),
    )
    summary = _DirectorySummary(*buckets.distinct().select(*agg_exprs).first())

    rows = docs.drop("shard").select(
        struct("*").alias("row"),
        _hash_doc_id().alias("hash"),
        document_bytes().alias("size"),
        monotonically_increasing_id().alias("number"),
        lit(None)
        .cast("struct<depth: int, bytes: bigint, largest: bigint>")
        .alias("bucket"),
    )
    for level in summary.levels:
        entry = struct("depth", "bytes", "largest").alias("entry")
        entries = directory.where(col("level") == level).select("prefix", entry)
        rows = (
            rows.withColumn("prefix", _bit_prefix(col("hash"), HASH_BITS, lit(level)))
            .join(entries, "prefix", "left")
            .withColumn("bucket", coalesce("bucket", "entry"))
            .drop("entry")
        )
    shard_name = concat(
        lit("h"), left(lpad(F.bin("hash"), HASH_BITS, "0"), "bucket.depth")
    )
    fits = col("bucket.bytes") <= greatest("bucket.largest", lit(max_bytes))
    sharded = rows.where(fits).select("row.*", shard_name.alias("shard"))
    if summary.largest > max_bytes:
        sharded = sharded.union(
            _assign_overflow_shards(rows.where(~fits), shard_name, max_bytes)
        )
    return sharded, summary


def _assign_overflow_shards(
    rows: DataFrame, base_name: Column, max_bytes: int
) -> DataFrame:
    """Salt each id's rows to spread them across tasks, then split each salted group by size."""
    salt = pmod(xxhash64("number"), ceil(col("bucket.bytes") / (8 * max_bytes)))
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("hash", salt).orderBy("number")
    )
    # Rows that start within the same stride are guaranteed to end within the size limit.
    stride = greatest(max_bytes - col("bucket.largest") + 1, lit(1))
    part = floor((cumulative_bytes - col("size")) / stride)
    return rows.select("row.*", concat_ws("-", base_name, salt, part).alias("shard"))
