"""DuckDB reference queries for the model maintenance jobs."""

from gamekin.plans.changes_sql import MERGED_SOURCES
from gamekin.plans.features_sql import TERM_IDF
from gamekin.plans.model_sql import (
    CHANNELS,
    FEATURES,
    SNAPSHOTS,
    neighbour_lists_subquery,
)

WITH_BOTH_MODELS = (
    f"WITH fitted AS ({TERM_IDF}), {CHANNELS}, {MERGED_SOURCES}, {FEATURES}"
)

NEW_GAME_WEIGHTS = f"""{WITH_BOTH_MODELS}
SELECT devicetype, walletgameid, term, tf, df IS NOT NULL AS known,
       tf * ln((coalesce(total.m, 0) + 1) / (coalesce(df, 0) + 1)) AS weight
FROM counts ANTI JOIN game_tags USING (walletgameid) ANTI JOIN games USING (walletgameid)
LEFT JOIN fitted USING (devicetype, term)
LEFT JOIN (SELECT DISTINCT devicetype, m FROM fitted) total USING (devicetype)"""

IDF_DRIFT = f"""{WITH_BOTH_MODELS}
SELECT devicetype, term, coalesce(fitted.df, 0) AS df_before, coalesce(stats.df, 0) AS df_after,
       fitted.idf AS idf_before, stats.idf AS idf_after,
       CASE WHEN df_before = 0 THEN 'new' WHEN df_after = 0 THEN 'gone'
            WHEN df_before = df_after THEN 'same' ELSE 'changed' END AS status
FROM fitted FULL JOIN stats USING (devicetype, term)"""

SIMILAR_GAMES_REFRESH = f"""
WITH a AS {neighbour_lists_subquery(SNAPSHOTS)}, b AS {neighbour_lists_subquery(MERGED_SOURCES)}
SELECT devicetype, game1, game2,
       CASE WHEN a.rn IS NULL THEN 'entered' WHEN b.rn IS NULL THEN 'left' ELSE 'moved' END
           AS movement,
       a.rn AS old_rn, b.rn AS new_rn, a.distance AS old_distance, b.distance AS new_distance
FROM a FULL JOIN b USING (devicetype, game1, game2)
WHERE a.rn IS DISTINCT FROM b.rn"""

SOURCES_BEFORE = """
tag_rows AS (FROM game_tags WHERE coalesce(taggedat < TIMESTAMPTZ '{day} 00:00:00+00', true)),
game_rows AS (FROM games WHERE coalesce(addedat < TIMESTAMPTZ '{day} 00:00:00+00', true))"""

SIMILAR_GAMES_BACKFILL = " UNION ALL ".join(
    f"SELECT '{day}' AS rundate, * FROM {neighbour_lists_subquery(SOURCES_BEFORE.format(day=day))}"
    for day in ("2023-01-01", "2023-07-01", "2024-01-01")
)
