"""Tests for the query plan used to overwrite table partitions."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from gamekin.sources.tables import OrcTable
from gamekin.sources.workspace import new_scratch_table_name


def test_partition_overwrite_does_not_sort_rows(spark):
    df = spark.range(90, numPartitions=1).selectExpr("id", "string(id % 9) AS part")
    table = OrcTable(spark, new_scratch_table_name(spark, "parts"), part_column="part")
    table.prepare_for(df)
    original_insert = DataFrameWriter.insertInto
    plans = []

    def explain_and_insert(writer, table_name, overwrite):
        statement = f"EXPLAIN INSERT OVERWRITE {table_name} SELECT * FROM {{rows}}"
        plans.append(spark.sql(statement, rows=df).first().plan)
        original_insert(writer, table_name, overwrite)

    with patch.object(DataFrameWriter, "insertInto", explain_and_insert):
        table.replace_parts(df)
    assert sorted(table.read().collect()) == df.collect()
    assert "WriteFiles" in plans[0]
    assert "Sort" not in plans[0]
