"""ORC tables in the session catalog."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from gamekin.session import STEP_SETTINGS, settings_applied
from gamekin.sources.workspace import materialize_all, temporary_tables

log = logging.getLogger(__name__)

# Let each task write a few partitions concurrently, to avoid a sort on the partition columns.
_WRITE_SETTINGS = {**STEP_SETTINGS, "spark.sql.maxConcurrentOutputFileWriters": "4"}


class WriteError(RuntimeError):
    """A table could not be written."""


@dataclass(frozen=True)
class OrcTable:
    """A named ORC table, optionally partitioned by one string column for partition overwrites."""

    spark: SparkSession
    name: str
    part_column: str | None = None

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself.

        The new rows are fully staged before an existing table is modified. If the final write
        fails, the previous rows are restored.
        """
        with self._reporting("overwrite"), temporary_tables() as temp_tables:
            if not self.exists():
                self._writer(df).saveAsTable(self.name)
                return
            (staged, backup), partition_cols = (
                materialize_all(df, self.read()),
                self.partition_columns(),
            )
            try:
                self._writer(staged).saveAsTable(self.name, mode="overwrite")
            except Exception:
                log.error(
                    "The old and new rows stay in %s", [path for _, path in temp_tables]
                )
                temp_tables.clear()
                backup.write.saveAsTable(self.name, "orc", "overwrite", partition_cols)
                raise

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files, creating the table if it does not exist."""
        with self._reporting("append to"):
            self._writer(df).saveAsTable(self.name, mode="append")

    def truncate(self) -> None:
        """Delete all rows and keep the table definition."""
        with self._reporting("truncate"):
            self.spark.sql("TRUNCATE TABLE IDENTIFIER(:name)", {"name": self.name})

    def prepare_for(self, df: DataFrame) -> None:
        """Create an empty table for `df`, or validate the existing schema and partitioning."""
        with self._reporting("prepare"):
            if not self.exists():
                self._writer(df.limit(0)).saveAsTable(self.name)
                return
            if dict(self.read().dtypes) != dict(df.dtypes):
                raise ValueError(f"its columns are not {df.dtypes}")
            if self.partition_columns() != self._wanted_partition_columns():
                raise ValueError(f"it is not partitioned by {self.part_column}")

    def partition_columns(self) -> list[str]:
        columns = self.spark.catalog.listColumns(self.name)
        return [column.name for column in columns if column.isPartition]

    def parts(self) -> list[str]:
        """Return the `part_column` values of the committed partitions."""
        return sorted({values[0] for values in self._partitions()})

    def replace_parts(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. They are left unchanged if the job fails."""
        settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        with self._reporting("write to"), settings_applied(self.spark, settings):
            df.select(*self.read().columns).write.insertInto(self.name, overwrite=True)

    def replace_part(self, value: str, date: str, df: DataFrame) -> None:
        """Overwrite partition `value` with `df`, which must hold only its rows, as of `date`."""
        self.replace_parts(df)

    def add_part(self, value: str) -> None:
        """Register a partition in the catalog, even if it has no rows."""
        self._alter(f"ADD IF NOT EXISTS {self._partition(value)}")

    def drop_part(self, value: str) -> None:
        """Drop the partitions whose `part_column` equals `value`."""
        for values in self._partitions():
            if values[0] == value:
                self._alter(f"DROP {self._partition(*values)}")

    def _wanted_partition_columns(self) -> list[str]:
        return [self.part_column] if self.part_column else []

    def _partitions(self) -> list[list[str]]:
        """Return the partition column values of each partition."""
        rows = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        return [
            [unquote(pair.partition("=")[2]) for pair in row[0].split("/")]
            for row in rows
        ]

    def _partition(self, *values: str) -> str:
        escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
        pairs = map("{} = '{}'".format, self._wanted_partition_columns(), escaped)
        return f"PARTITION ({', '.join(pairs)})"

    def _alter(self, clause: str) -> None:
        with self._reporting("alter"):
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) {clause}", {"name": self.name}
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Disable ORC dictionary encoding: it is slow, and repeated strings compress as well without.
        writer = df.write.format("orc").option("orc.dictionary.key.threshold", "0")
        partition_cols = self._wanted_partition_columns()
        return writer.partitionBy(partition_cols) if partition_cols else writer

    @contextmanager
    def _reporting(self, action: str) -> Iterator[None]:
        try:
            with settings_applied(self.spark, _WRITE_SETTINGS):
                yield
        except Exception as error:
            log.error("Could not %s table %s: %s", action, self.name, error)
            raise WriteError(
                f"could not {action} table {self.name}: {error}"
            ) from error


@dataclass(frozen=True)
class DatedOrcTable(OrcTable):
    """A table whose last columns are `part_column` and `date_column`, with one date per value.

    Spark places partition columns last, so the date must be a partition column too.
    """

    date_column: str = "rundate"

    def replace_part(self, value: str, date: str, df: DataFrame) -> None:
        """Overwrite the existing date partition, then rename it, so `value` never has two dates."""
        dates = [
            stored_date
            for stored_value, stored_date in self._partitions()
            if stored_value == value
        ]
        write_date = date if date in dates or not dates else dates[0]
        self.replace_parts(df.withColumn(self.date_column, lit(write_date)))
        for stale_date in set(dates) - {write_date}:
            self._alter(f"DROP {self._partition(value, stale_date)}")
        if write_date != date:
            self._alter(
                f"{self._partition(value, write_date)} RENAME TO {self._partition(value, date)}"
            )

    def _wanted_partition_columns(self) -> list[str]:
        return [self.part_column, self.date_column]


class UnpartitionedOrcTable(OrcTable):
    """A table that stores `part_column` as a regular column, so updates need a full rewrite."""

    def parts(self) -> list[str]:
        return [
            row[0] for row in self.read().select(self.part_column).distinct().collect()
        ]

    def replace_parts(self, df: DataFrame) -> None:
        incoming_values = df.select(self.part_column).distinct()
        unchanged = self.read().join(incoming_values, self.part_column, "left_anti")
        self.overwrite(unchanged.unionByName(df).select(*self.read().columns))

    def drop_part(self, value: str) -> None:
        self.overwrite(self.read().where(~col(self.part_column).eqNullSafe(value)))

    def _wanted_partition_columns(self) -> list[str]:
        return []
