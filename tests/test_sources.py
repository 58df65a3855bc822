"""Tests for source reads, schema validation and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, parse_json, raise_error, when
from gamekin.plans.warehouse import query_sources
from gamekin.sources.catalogue import SourceError, check_sources, read_source
from gamekin.sources.tables import OrcTable, WriteError
from gamekin.sources.workspace import (
    materialize,
    create_scratch_database,
    new_scratch_table_name,
    get_shared_dir,
    stored,
    temporary_tables,
)
from tests.support import assert_same_rows, collect_rows


def test_source_validation_reports_all_errors_at_once(catalogue):
    invalid_tags_df = catalogue.tags.drop("channel").withColumn(
        "walletgameid", lit("1")
    )
    with pytest.raises(SourceError) as exc_info:
        check_sources({"game_tags": invalid_tags_df, "games": None})
    assert str(exc_info.value).split("; ") == [
        "column game_tags.channel is missing",
        "column game_tags.walletgameid is string, expected bigint",
        "table games is missing",
    ]


def test_source_validation_accepts_narrower_id_types(catalogue):
    check_sources(
        {"games": catalogue.games.withColumn("gameid", col("gameid").cast("int"))}
    )


def test_missing_file_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="table games"):
        read_source(spark, str(tmp_path), "games")


def test_query_sources_resolves_tables_without_leaking_temp_views(spark, catalogue):
    query = "SELECT gameid, '{}' FROM games WHERE providername = :name ORDER BY 1 DESC -- newest"
    result_df = query_sources(spark, query, {"games": catalogue.games}, name="North")
    assert collect_rows(result_df) == [(1030, "{}"), (104, "{}"), (103, "{}")]
    assert not spark.catalog.tableExists("games")


def test_partition_values_support_special_characters(spark):
    partition_values = ["it's", "a/b c=%20", "back\\slash"]
    table = OrcTable(spark, new_scratch_table_name(spark, "parts"), part_column="part")
    table.overwrite(
        spark.createDataFrame(list(enumerate(partition_values)), "n int, part string")
    )
    assert sorted(table.parts()) == sorted(partition_values)
    for value in partition_values:
        table.drop_part(value)
    assert table.read().isEmpty()


@pytest.mark.parametrize("part_column", [None, "part"])
def test_failed_overwrite_preserves_existing_table(spark, part_column):
    database = create_scratch_database(spark)
    table = OrcTable(spark, f"{database}.lists", part_column)
    df = spark.range(0, 8, 1, 4).withColumn("part", lit("a"))
    table.overwrite(df)
    failing_expr = when(col("id") < 7, -1).otherwise(
        raise_error(lit("a made-up failure"))
    )
    with pytest.raises(WriteError, match="a made-up failure"):
        table.overwrite(df.withColumn("id", failing_expr))
    with pytest.raises(WriteError, match="ORC"):
        table.overwrite(df.withColumn("id", parse_json(lit("1"))))
    assert_same_rows(table.read(), df)
    table.overwrite(table.read().where("id = 3"))
    assert_same_rows(table.read(), [(3, "a")])
    assert [table_info.name for table_info in spark.catalog.listTables(database)] == [
        "lists"
    ]


def test_stored_function_keeps_result_and_drops_intermediate_tables(spark):
    scratch_dir = Path(
        materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
    ).parents[1]
    paths_before = set(scratch_dir.iterdir())
    with temporary_tables():
        result_df = stored(lambda: materialize(spark.range(5)).where("id > 2"))()
        assert (
            result_df.count() == 2
            and len(set(scratch_dir.iterdir()) - paths_before) == 1
        )
    assert set(scratch_dir.iterdir()) == paths_before


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
