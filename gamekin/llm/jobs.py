"""Jobs that run each corpus operator with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from gamekin.llm.decontamination import flag_contaminated
from gamekin.llm.extraction import extract_main_text, fit_extractor
from gamekin.llm.lines import drop_repeated_lines
from gamekin.llm.mixing import build_mixing_order
from gamekin.llm.near_duplicates import cluster_near_duplicates
from gamekin.llm.quality import assess_documents
from gamekin.llm.sharding import document_bytes, write_shards
from gamekin.llm.substrings import drop_repeated_passages
from gamekin.llm.toxicity import flag_toxic
from gamekin.sources.catalogue import read_source
from gamekin.sources.workspace import new_scratch_path

_FOLDS = 5


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and report if it passes quality filters."""
    return assess_documents(read_source(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line or differ from it by one character or word."""
    return drop_repeated_lines(read_source(spark, data_dir, "documents"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the ids for model evaluation.

    `predicted` uses a fixed threshold of 0.5; `flagged` uses the per-language `threshold`.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % _FOLDS == 0
    train_labels = read_source(spark, data_dir, "labels").where(~is_held_out)
    return flag_toxic(read_source(spark, data_dir, "documents"), train_labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; report counts and a hash of the remaining text."""
    return drop_repeated_passages(read_source(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, excluding menus, adverts and comments."""
    pages = read_source(spark, data_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing a few word substitutions."""
    docs, benchmark = (
        read_source(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan document sampling, repetition and ordering to balance sources in a training run."""
    return build_mixing_order(read_source(spark, data_dir, "documents"))


def shard_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards to the shared directory, and list each shard's contents."""
    docs = read_source(spark, data_dir, "documents")
    sharded_docs = write_shards(docs, new_scratch_path(spark, "shards"))
    return sharded_docs.select("doc_id", "shard", document_bytes().alias("n_bytes"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and report which one to keep per cluster."""
    return cluster_near_duplicates(read_source(spark, data_dir, "documents"))
