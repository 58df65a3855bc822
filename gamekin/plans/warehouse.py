"""Load data from the source tables using Spark SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gamekin.settings import DESKTOP, PRODUCTION
from gamekin.sources.catalogue import Catalogue, read_source

# Pre-aggregate both sides to avoid join fan-out for games with many rows in both tables.
TAGGED_GAMES = """
WITH tagged AS (
    SELECT walletgameid, count(*) AS n_tags FROM game_tags GROUP BY walletgameid
), listed AS (
    SELECT walletgameid,
           if(providername = 'Nyx', 'NyxCasino', providername) AS providernames,
           classification,
           count(*) AS n_listings
    FROM games
    WHERE contains(channel, :channel) AND walletgameid != 0 AND classification != ''
    GROUP BY ALL
)
SELECT walletgameid, providernames, classification, n_tags * n_listings AS n_rows
FROM tagged JOIN listed USING (walletgameid)
"""

GAMES_WITH_TAGS = """
SELECT tagname, walletgameid, count(*) AS n_rows
FROM game_tags
WHERE contains(channel, :channel) AND array_contains(:tags, tagname)
GROUP BY ALL
"""


def query_sources(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    **parameters: object,
) -> DataFrame:
    """Run `query` against the named `tables`, binding `parameters` to its `:name` markers.

    Table names are scoped to this query; the session's views and tables are unaffected.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({escaped_query}\n)", parameters, **tables)


def sql_source_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (tag row, listing) pairs per tagged Desktop game, provider and classification."""
    tags, games = Catalogue.read(spark, data_dir)
    return query_sources(
        spark, TAGGED_GAMES, {"game_tags": tags, "games": games}, channel=DESKTOP
    )


def sql_source_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Desktop games with the excluded tag or a special tag in a single scan."""
    tables = {"game_tags": read_source(spark, data_dir, "game_tags")}
    tags = [PRODUCTION.excluded_tag, *PRODUCTION.special_tags]
    return query_sources(spark, GAMES_WITH_TAGS, tables, channel=DESKTOP, tags=tags)
