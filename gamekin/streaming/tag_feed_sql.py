"""DuckDB SQL for the final results of the tag feed streams."""

from gamekin.plans.changes_sql import VALID_TAG_CHANGES
from gamekin.plans.model_sql import CHANNELS

IS_LATE = "receivedat > changedat + INTERVAL 24 HOURS"

STREAM_TAG_INGEST = f"""
SELECT DISTINCT changeid, changetype, walletgameid, tagname, classification, channel, changedat,
       CASE WHEN coalesce(changetype, '') NOT IN ('add', 'remove') THEN 'bad_type'
            WHEN walletgameid IS NULL OR tagname IS NULL OR channel IS NULL THEN 'no_key'
            ELSE 'ok' END AS verdict,
       {IS_LATE} AS is_late
FROM game_tag_changes"""

STREAM_TAG_STATE = f"""
SELECT walletgameid, tagname, channel, changetype = 'add' AS present, classification, changeid,
       changedat, count(*) OVER (PARTITION BY walletgameid, tagname, channel) AS n_changes
FROM {VALID_TAG_CHANGES}
QUALIFY row_number() OVER (
    PARTITION BY walletgameid, tagname, channel ORDER BY changedat DESC, changeid DESC) = 1"""

STREAM_TAG_ACTIVITY = f"""
WITH {CHANNELS}
SELECT (changedat AT TIME ZONE 'UTC')::DATE AS change_date, devicetype, tagname,
       count(*) FILTER (changetype = 'add') AS n_adds,
       count(*) FILTER (changetype = 'remove') AS n_removes,
       count(*) FILTER ({IS_LATE}) AS n_late
FROM {VALID_TAG_CHANGES} JOIN channels ON contains(channel, devicetype)
WHERE tagname <> '' GROUP BY ALL"""

STREAM_EDIT_SESSIONS = f"""
WITH starts AS (
    FROM (SELECT DISTINCT walletgameid, changedat AS first_at FROM {VALID_TAG_CHANGES})
    QUALIFY coalesce(
        first_at - INTERVAL 30 MINUTES
            > lag(first_at) OVER (PARTITION BY walletgameid ORDER BY first_at),
        true))
SELECT c.walletgameid, first_at, max(changedat) AS last_at, count(*) AS n_changes,
       count(*) FILTER (changetype = 'add') AS n_adds
FROM {VALID_TAG_CHANGES} c
ASOF JOIN starts s ON c.walletgameid = s.walletgameid AND changedat >= first_at
GROUP BY ALL"""
