"""Source table schemas, schema validation and readers."""

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SCHEMAS = {
    "game_tags": {
        "gametagid": "bigint",
        "classification": "string",
        "tagname": "string",
        "channel": "string",
        "walletgameid": "bigint",
        "taggedat": "timestamp",
    },
    "games": {
        "gameid": "bigint",
        "walletgameid": "bigint",
        "providername": "string",
        "classification": "string",
        "channel": "string",
        "gamename": "string",
        "description": "string",
        "addedat": "timestamp",
    },
    "game_tag_changes": {
        "changeid": "bigint",
        "changetype": "string",
        "walletgameid": "bigint",
        "tagname": "string",
        "classification": "string",
        "channel": "string",
        "changedat": "timestamp",
        "receivedat": "timestamp",
    },
    "game_changes": {
        "changeid": "bigint",
        "changetype": "string",
        "gameid": "bigint",
        "walletgameid": "bigint",
        "providername": "string",
        "classification": "string",
        "channel": "string",
        "changedat": "timestamp",
        "receivedat": "timestamp",
    },
    "customer_groups": {
        "tablename": "string",
        "brandid": "bigint",
        "countrycode": "string",
    },
    "listed_games": {"walletgameid": "bigint", "listname": "string"},
    "damped_labels": {"label": "string", "listname": "string"},
    "provider_aliases": {"oldname": "string", "newname": "string"},
    "list_impressions": {
        "impressionid": "bigint",
        "playerid": "bigint",
        "devicetype": "string",
        "g1": "bigint",
        "g2": "bigint",
        "rn": "int",
        "shownat": "timestamp",
        "receivedat": "timestamp",
    },
    "game_plays": {
        "playid": "bigint",
        "playerid": "bigint",
        "devicetype": "string",
        "gameid": "bigint",
        "impressionid": "bigint",
        "playedat": "timestamp",
        "receivedat": "timestamp",
    },
}

# Stored types that can be widened to the declared type without loss.
_TYPE_PROMOTIONS = {"tinyint": "bigint", "smallint": "bigint", "int": "bigint"}


class SourceError(ValueError):
    """A source table is missing or does not have the columns a job needs."""


def declared_schema(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )


def check_sources(
    tables: Mapping[str, DataFrame | None],
    required_columns: Mapping[str, Iterable[str]] = SCHEMAS,
) -> None:
    """Raise a single `SourceError` listing all missing tables or columns and type mismatches."""
    errors = []
    for table, df in tables.items():
        if df is None:
            errors.append(f"table {table} is missing")
            continue
        actual_types = dict(df.dtypes)
        for column in required_columns[table]:
            actual = actual_types.get(column)
            expected = SCHEMAS[table][column]
            if actual is None:
                errors.append(f"column {table}.{column} is missing")
            elif _TYPE_PROMOTIONS.get(actual, actual) != expected:
                errors.append(
                    f"column {table}.{column} is {actual}, expected {expected}"
                )
    if errors:
        raise SourceError("; ".join(errors))


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a file or a directory."""
    path = f"{data_dir}/{table}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        log.error("Table %s cannot be read from %s", table, path)
        raise SourceError(f"table {table} cannot be read from {path}") from error


def find_table(spark: SparkSession, name: str) -> DataFrame | None:
    """Return a table from the session catalog, or None if it does not exist."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


class Catalogue(NamedTuple):
    """The two tables that describe the games: their tags and their listings."""

    tags: DataFrame
    games: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        return cls(
            read_source(spark, data_dir, "game_tags"),
            read_source(spark, data_dir, "games"),
        )
