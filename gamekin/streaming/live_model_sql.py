"""DuckDB SQL for the final results of the incremental model update streams."""

from gamekin.plans.changes_sql import MERGE_TAG_CHANGES
from gamekin.plans.model_sql import (
    CHANNELS,
    FEATURES,
    WITH_FEATURES,
    pair_distances_cte,
    top,
)

STREAM_TERM_IDF = f"""{WITH_FEATURES}
SELECT devicetype, term, sum(tf)::BIGINT AS occurrences, df, m, idf
FROM counts JOIN stats USING (devicetype, term) GROUP BY ALL"""

WITH_NEW_GAME_FEATURES = f"""
WITH {CHANNELS},
tag_rows AS (
    FROM ({MERGE_TAG_CHANGES})
    ANTI JOIN game_tags USING (walletgameid) ANTI JOIN games USING (walletgameid)),
game_rows AS (FROM games WHERE false),
{FEATURES}"""

STREAM_NEW_GAME_NEIGHBOURS = f"""{WITH_FEATURES},
new_specials AS ({WITH_NEW_GAME_FEATURES} FROM specials),
new_weights AS (
    SELECT devicetype, walletgameid, term, tf * ln((sizes.m + 1) / (coalesce(df, 0) + 1)) AS weight
    FROM ({WITH_NEW_GAME_FEATURES} FROM counts)
    JOIN sizes USING (devicetype) LEFT JOIN stats USING (devicetype, term)),
new_games AS (SELECT DISTINCT devicetype, walletgameid FROM new_weights),
{pair_distances_cte("new_games", "new_weights", "new_specials")}
SELECT devicetype, game1, game2, distance, rn FROM {top(10)}"""
