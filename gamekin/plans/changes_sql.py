"""DuckDB reference queries for the change data capture jobs."""

VALID_TAG_CHANGES = """(
    SELECT DISTINCT * FROM game_tag_changes
    WHERE changetype IN ('add', 'remove')
      AND walletgameid IS NOT NULL AND tagname IS NOT NULL AND channel IS NOT NULL)"""

MERGE_TAG_CHANGES = f"""
WITH latest AS (
    FROM {VALID_TAG_CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY walletgameid, tagname, channel ORDER BY changedat DESC, changeid DESC) = 1)
SELECT gametagid, classification, tagname, channel, walletgameid, taggedat
FROM game_tags ANTI JOIN latest USING (walletgameid, tagname, channel)
UNION ALL
SELECT NULL, classification, tagname, channel, walletgameid, changedat
FROM latest WHERE changetype = 'add'"""

MERGE_GAME_CHANGES = """
WITH latest AS (
    FROM game_changes WHERE changetype IN ('upsert', 'delete') AND gameid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gameid ORDER BY changedat DESC, changeid DESC) = 1)
SELECT gameid, walletgameid, providername, classification, channel, changedat
FROM latest WHERE changetype = 'upsert'
UNION ALL
SELECT gameid, walletgameid, providername, classification, channel, NULL
FROM games ANTI JOIN latest USING (gameid)"""

MERGED_SOURCES = (
    f"tag_rows AS ({MERGE_TAG_CHANGES}), game_rows AS ({MERGE_GAME_CHANGES})"
)

TAG_HISTORY = f"""
WITH steps AS (
    SELECT walletgameid, tagname, channel, changedat, changeid, changetype = 'add' AS present
    FROM {VALID_TAG_CHANGES}
    UNION
    SELECT walletgameid, tagname, channel, NULL, NULL, true FROM game_tags
    WHERE walletgameid IS NOT NULL AND tagname IS NOT NULL AND channel IS NOT NULL),
switches AS (
    FROM steps QUALIFY present <> lag(present, 1, false) OVER (
        PARTITION BY walletgameid, tagname, channel ORDER BY changedat NULLS FIRST, changeid))
SELECT walletgameid, tagname, channel, ((row_number() OVER history + 1) // 2)::INT AS period_no,
       changedat AS valid_from, lead(changedat) OVER history AS valid_to
FROM switches
WINDOW history AS (
    PARTITION BY walletgameid, tagname, channel ORDER BY changedat NULLS FIRST, changeid)
QUALIFY present"""

TAG_SNAPSHOT_DIFF = f"""
WITH earlier AS (SELECT walletgameid, tagname, classification, channel FROM game_tags),
later AS (SELECT walletgameid, tagname, classification, channel FROM ({MERGE_TAG_CHANGES}))
SELECT 'removed' AS side, * FROM (FROM earlier EXCEPT ALL FROM later)
UNION ALL
SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)"""
