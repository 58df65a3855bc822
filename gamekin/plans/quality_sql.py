"""DuckDB reference queries for the source data quality checks."""

SOURCE_PREVIEW = """
SELECT * FROM game_tags WHERE channel = 'Desktop'
ORDER BY gametagid, walletgameid NULLS LAST, tagname NULLS LAST, classification NULLS LAST,
         taggedat NULLS LAST
LIMIT 10"""

VALIDATE_SOURCES = """
SELECT source,
       CASE WHEN walletgameid IS NULL THEN 'no_id'
            WHEN source = 'games' AND walletgameid = 0 THEN 'not_a_game'
            WHEN coalesce(classification, '') = '' THEN 'no_classification'
            WHEN source = 'game_tags' AND coalesce(tagname, '') = '' THEN 'no_tag'
            WHEN NOT regexp_matches(coalesce(channel, ''), 'Desktop|Mobile') THEN 'no_channel'
            ELSE 'usable' END AS verdict,
       count(*) AS n_rows, count(DISTINCT walletgameid) AS n_games
FROM (
    SELECT 'game_tags' AS source, * FROM game_tags
    UNION ALL BY NAME SELECT 'games' AS source, * FROM games)
GROUP BY ALL"""

CATALOGUE_GAPS = """
WITH facts AS (
    SELECT walletgameid,
           count(*) FILTER (tagname <> '' AND classification <> '') AS n_tag_rows,
           count(gameid) AS n_game_rows,
           count(DISTINCT if(providername = 'Nyx', 'NyxCasino', nullif(providername, '')))
               AS n_providers,
           count(DISTINCT nullif(classification, '')) FILTER (gameid IS NOT NULL) AS n_classes
    FROM (FROM game_tags UNION ALL BY NAME FROM games)
    WHERE walletgameid NOT IN (0, -1) GROUP BY ALL)
SELECT walletgameid, issue, n_tag_rows, n_game_rows
FROM facts, LATERAL (VALUES
    ('no_game_row', n_game_rows = 0), ('untagged', n_tag_rows = 0),
    ('several_rows', n_game_rows > 1), ('provider_conflict', n_providers > 1),
    ('class_conflict', n_classes > 1)) issues(issue, applies)
WHERE applies"""

TAG_SPELLING_VARIANTS = r"""
SELECT tagname, normal_form,
       first(tagname) OVER (PARTITION BY normal_form ORDER BY n_rows DESC, tagname) AS preferred,
       n_rows, n_games
FROM (
    SELECT tagname,
           trim(regexp_replace(lower(tagname), '[ \t\n\v\f\r\x{00A0}]+', ' ', 'g'), ' ')
               AS normal_form,
           count(*) AS n_rows, count(DISTINCT walletgameid) AS n_games
    FROM game_tags GROUP BY tagname)
WHERE normal_form <> ''
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1"""
