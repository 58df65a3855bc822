"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input schema. See `gamekin.llm.documents` for the handling of nulls, duplicate rows,
extra columns and empty tables; stage-specific behaviour is documented on each stage.
"""

from pyspark.sql import DataFrame, SparkSession

from gamekin.llm.decontamination import drop_contaminated
from gamekin.llm.mixing import mix_documents
from gamekin.llm.near_duplicates import drop_near_duplicates
from gamekin.llm.quality import filter_by_quality
from gamekin.llm.sharding import write_shards
from gamekin.sources.catalogue import read_source
from gamekin.sources.workspace import new_scratch_path, stored, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the `benchmark` table under `sf_dir`."""
    return drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones by duplicating rows."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shards to the shared directory and return their rows with a `shard` name column."""
    return write_shards(docs, new_scratch_path(spark, "shards"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table under `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    only reruns that executor's tasks. Intermediate tables are cleaned up, leaving only the shards.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_source(spark, sf_dir, "documents")
    with temporary_tables():
        for _, stage in transform_stages:
            docs = stored(stage)(spark, docs, sf_dir)
        return write_stage(spark, docs, sf_dir)
