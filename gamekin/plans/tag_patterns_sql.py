"""DuckDB reference queries that the tag pattern jobs must match or approximate."""

WITH_TAG_SETS = """
WITH tag_sets AS (
    SELECT DISTINCT walletgameid, tagname FROM game_tags
    WHERE walletgameid <> -1 AND tagname <> '' AND classification <> ''),
total AS (SELECT count(DISTINCT walletgameid) AS n FROM tag_sets)"""

TAG_COOCCURRENCE = f"""{WITH_TAG_SETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY tagname) FROM tag_sets)
SELECT tag1, tag2, count(*) AS n_both, n1, n2, count(*) / (n1 + n2 - count(*)) AS jaccard,
       count(*) * (FROM total) / (n1 * n2) AS lift
FROM counted a(game, tag1, n1) JOIN counted b(game, tag2, n2) USING (game)
WHERE tag1 < tag2 GROUP BY tag1, tag2, n1, n2 HAVING count(*) >= 5"""

FREQUENT_TAG_SETS = f"""{WITH_TAG_SETS},
usual AS (FROM tag_sets QUALIFY count(*) OVER (PARTITION BY tagname) >= 10),
ones AS (SELECT walletgameid, [tagname] AS tags FROM usual),
twos AS (
    SELECT walletgameid, tags || [tagname] AS tags
    FROM ones JOIN usual USING (walletgameid) WHERE tagname > tags[1]),
threes AS (
    SELECT walletgameid, tags || [tagname] AS tags
    FROM twos JOIN usual USING (walletgameid) WHERE tagname > tags[2])
SELECT tags, len(tags)::INT AS n_tags, count(*) AS n_games, count(*) / (FROM total) AS support
FROM (FROM ones UNION ALL FROM twos UNION ALL FROM threes)
GROUP BY tags HAVING count(*) >= 10 AND 100 * count(*) >= (FROM total)"""

ALL_RESKIN_PAIRS = f"""{WITH_TAG_SETS},
sized AS (SELECT *, count(*) OVER (PARTITION BY walletgameid) FROM tag_sets)
SELECT game1, game2, count(*) AS n_shared, count(*) / (size1 + size2 - count(*)) AS jaccard
FROM sized a(game1, tagname, size1) JOIN sized b(game2, tagname, size2) USING (tagname)
WHERE game1 < game2 GROUP BY game1, game2, size1, size2
HAVING 5 * count(*) >= 4 * (size1 + size2 - count(*))"""

EXACT_TAG_REACH = """
WITH dated AS (
    SELECT tagname, walletgameid,
           date_trunc('month', taggedat AT TIME ZONE 'UTC')::DATE AS month_start
    FROM game_tags
    WHERE walletgameid <> -1 AND tagname <> '' AND classification <> '' AND taggedat IS NOT NULL)
SELECT DISTINCT tagname, month_start,
       count(*) OVER (PARTITION BY tagname, month_start) AS n_rows,
       count(DISTINCT walletgameid) OVER (PARTITION BY tagname ORDER BY month_start) AS games_so_far
FROM dated"""
