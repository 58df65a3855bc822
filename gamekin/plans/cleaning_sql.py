"""DuckDB reference query for the neighbour lists of the cleaned catalogue."""

from gamekin.plans.graphs_sql import CANONICAL_PROVIDERS
from gamekin.plans.model_sql import neighbour_lists_subquery
from gamekin.plans.quality_sql import TAG_SPELLING_VARIANTS

CLEAN_SOURCES = f"""
tag_rows AS (
    SELECT walletgameid, classification, channel, coalesce(preferred, game_tags.tagname) AS tagname
    FROM game_tags LEFT JOIN ({TAG_SPELLING_VARIANTS}) USING (tagname)),
game_rows AS (
    SELECT walletgameid, classification, channel, canonical_name AS providername
    FROM games LEFT JOIN ({CANONICAL_PROVIDERS}) USING (providername))"""

SIMILAR_GAMES_CLEANED = f"SELECT * FROM {neighbour_lists_subquery(CLEAN_SOURCES)}"
