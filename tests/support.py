"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import suppress
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gamekin.sources.catalogue import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
ARROW_SCHEMAS = {
    **{
        table: pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        for table, columns in SCHEMAS.items()
    },
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Low thresholds make a hundred rows exercise the code paths intended for billions.
LARGE_DATA_SETTINGS = {
    "spark.gamekin.search.scanRows": "0",
    "spark.gamekin.search.tileRows": "48",
    "spark.gamekin.hotGroupRows": "20",
}


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def build_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, ARROW_SCHEMAS[table])


def source(
    spark: SparkSession, table: str, columns: str, rows: list[tuple]
) -> DataFrame:
    """Create a source DataFrame from tuples matching the space-separated column names."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(build_arrow_table(table, records))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables to a directory as Parquet. Omitted tables are written empty."""
    for table in ARROW_SCHEMAS:
        pq.write_table(
            build_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ARROW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Compare rows as multisets, allowing floats rounded to six decimals to differ by 1e-6."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
        expected = collect_rows(expected)
    actual_rows = collect_rows(actual)
    expected_rows = expected
    for row, other in zip(
        _find_unmatched_rows(actual_rows, expected_rows),
        _find_unmatched_rows(expected_rows, actual_rows),
    ):
        assert row == other or _is_close(row, other), f"got {row}, expected {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _find_unmatched_rows(rows: list[tuple], other_rows: list[tuple]) -> list[tuple]:
    """Return the sorted multiset difference, or all rows sorted if any row is unhashable."""
    with suppress(TypeError):
        rows = (Counter(rows) - Counter(other_rows)).elements()
    return sorted(rows, key=_sort_key)


def _is_float(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_is_float, value))
    )


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not _is_float(value)]), repr(row)


def _is_close(value, other) -> bool:
    if isinstance(value, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(value) == len(other) and all(map(_is_close, value, other))
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(
            value, other, abs_tol=1.01e-6 if round(value, 6) == value else 1e-12
        )
    return value == other
