"""Base classes and helpers for streaming jobs: file sources, checkpoints, triggers and replay."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gamekin.plans.changes import in_batches
from gamekin.session import settings_applied, task_count
from gamekin.sources.catalogue import declared_schema, read_source
from gamekin.sources.upserts import UpsertTable
from gamekin.sources.workspace import new_scratch_path

# The arrival timestamp column of each streamed table.
ARRIVAL_TIME_COLUMNS = {
    "game_tag_changes": "receivedat",
    "game_changes": "receivedat",
    "game_tags": "taggedat",
}

# A backlog is processed in micro-batches of about this many input bytes per table.
BATCH_BYTES_SETTING = "spark.gamekin.stream.batchBytes"
BATCH_BYTES = 8 << 30

# Arbitrarily late rows must count, so no watermark may evict state. RocksDB keeps it on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# An `availableNow` run stops once caught up, so its state stores need not stay loaded.
_UNLOAD_STATE_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"


class StreamJob(ABC):
    """Reads Parquet files from `<inbox>/<table>` and stores its output and state in `folder`.

    A job recreated with the same directories resumes from the last checkpoint.
    """

    tables: Sequence[str] = ("game_tag_changes",)

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    @abstractmethod
    def writers(self) -> Mapping[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all input processed so far."""

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the queries with trigger interval `every` (e.g. '1 minute'), or `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = {
            **_ROCKSDB_STATE_SETTINGS,
            _UNLOAD_STATE_SETTING: str(not every),
            "spark.sql.shuffle.partitions": str(task_count(self.spark)),
        }
        with settings_applied(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def stream(self, table: str) -> DataFrame:
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return reader.schema(declared_schema(table)).parquet(f"{self.inbox}/{table}")

    def table(
        self, name: str, template_df: DataFrame, key: Sequence[str]
    ) -> UpsertTable:
        """Return an upsert table with the columns of `template_df`, versioned by `batch`."""
        schema = _with_batch_id(template_df, 0).schema
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, key, ["batch"])


class AggregatingJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table."""

    key: Sequence[str]

    @abstractmethod
    def aggregate(self) -> DataFrame:
        """Return the streaming aggregation, grouped by `key`."""

    def writers(self) -> Mapping[str, DataStreamWriter]:
        totals = self.aggregate()
        table = self.table("totals", totals, self.key)
        writer = totals.writeStream.outputMode("update")
        return {"totals": writer.foreachBatch(partial(store_batch, table))}

    def result(self) -> DataFrame:
        return self.table("totals", self.aggregate(), self.key).read().drop("batch")


def store_batch(table: UpsertTable, rows: DataFrame, batch: int) -> None:
    """Upsert a micro-batch with its batch ID, then compact the table if it is fragmented."""
    table.upsert(_with_batch_id(rows, batch))
    table.compact_if_scattered()


def replay(
    spark: SparkSession,
    data_dir: str,
    job_class: type[StreamJob],
    num_batches: int = 2,
    **job_kwargs,
) -> DataFrame:
    """Replay archived feeds through a job and return its final result.

    Rows are delivered unchanged, in arrival order. The job stops after each input batch and
    resumes from its checkpoint for the next.
    """
    root = new_scratch_path(spark, "replay")
    job = job_class(spark, f"{root}/inbox", f"{root}/job", **job_kwargs)
    batches = {
        table: in_batches(
            read_source(spark, data_dir, table),
            ARRIVAL_TIME_COLUMNS[table],
            num_batches,
        )
        for table in job.tables
    }
    for batch_index in range(num_batches):
        for table in job.tables:
            batches[table][batch_index].write.parquet(
                f"{job.inbox}/{table}", mode="append"
            )
        job.catch_up()
    return job.result()


def _with_batch_id(rows: DataFrame, batch: int) -> DataFrame:
    return rows.withColumn("batch", lit(batch).cast("bigint"))
