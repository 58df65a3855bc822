"""DuckDB reference queries defining the expected output of the graph jobs."""

from gamekin.plans.model_sql import WITH_FEATURES, WITH_LISTS

WITH_LINKS = f"""
WITH RECURSIVE
nodes AS MATERIALIZED ({WITH_FEATURES} FROM candidates),
links AS MATERIALIZED ({WITH_LISTS} SELECT devicetype, game1, game2 FROM lists WHERE rn <= 10)"""

GAME_FAMILIES = f"""{WITH_LINKS},
mutual AS (
    FROM links SEMI JOIN links back(devicetype, game2, game1) USING (devicetype, game1, game2)),
connected(devicetype, game1, relative) AS (
    SELECT devicetype, walletgameid, walletgameid FROM nodes
    UNION
    SELECT devicetype, game2, relative FROM connected JOIN mutual USING (devicetype, game1)
    WHERE relative < game2),
families AS (SELECT devicetype, game1, min(relative) AS family_id FROM connected GROUP BY ALL)
SELECT devicetype, game1 AS walletgameid, family_id,
       count(*) OVER (PARTITION BY devicetype, family_id) AS family_size,
       count(game2)::INT AS n_links
FROM families LEFT JOIN mutual USING (devicetype, game1) GROUP BY devicetype, game1, family_id"""

GAME_INFLUENCE = f"""{WITH_LINKS},
players AS (
    SELECT devicetype, game1, count(*) AS n_out, count(*) OVER (PARTITION BY devicetype) AS n
    FROM links GROUP BY devicetype, game1),
flows AS (
    SELECT devicetype, game1, game2, 1 / n_out AS part, n
    FROM links JOIN players USING (devicetype, game1)
    UNION ALL SELECT devicetype, game1, game1, 0, n FROM players),
scores(step, devicetype, game1, score) AS (
    SELECT 0, devicetype, game1, 1 / n FROM players
    UNION ALL
    SELECT step + 1, devicetype, game2, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * part)
    FROM scores JOIN flows USING (devicetype, game1) WHERE step < 20
    GROUP BY step, devicetype, game2, n)
SELECT devicetype, walletgameid, score, count(game1) AS n_incoming
FROM scores s(step, devicetype, walletgameid, score)
LEFT JOIN links l(devicetype, game1, walletgameid) USING (devicetype, walletgameid)
WHERE step = 20 GROUP BY ALL"""

REACH_FROM_TOP_GAMES = f"""{WITH_LINKS},
reached(devicetype, game1, hops, start_game) USING KEY (devicetype, game1) AS (
    SELECT devicetype, walletgameid, 0, walletgameid FROM nodes
    WHERE walletgameid IN (SELECT walletgameid FROM listed_games WHERE listname = 'top')
    UNION ALL
    SELECT devicetype, game2, min(hops) + 1, min(start_game)
    FROM reached JOIN links USING (devicetype, game1)
    ANTI JOIN (SELECT devicetype, game1 AS game2 FROM recurring.reached) USING (devicetype, game2)
    GROUP BY devicetype, game2)
SELECT * FROM nodes
LEFT JOIN reached r(devicetype, walletgameid, hops, start_game) USING (devicetype, walletgameid)"""

CANONICAL_PROVIDERS = """
WITH RECURSIVE
links AS (
    SELECT oldname, min(newname) AS newname FROM provider_aliases
    WHERE newname <> oldname GROUP BY ALL),
walks(origin, visited) AS (
    FROM links
    UNION SELECT origin, newname FROM walks JOIN links ON visited = oldname),
ends AS (
    SELECT origin, min(visited) AS name, bool_or(visited IN (SELECT oldname FROM links)) AS cyclic
    FROM walks
    WHERE visited NOT IN (SELECT oldname FROM links)
       OR visited IN (SELECT origin FROM walks WHERE origin = visited)
    GROUP BY origin)
SELECT *, sum(n_rows) OVER (PARTITION BY canonical_name)::BIGINT AS canonical_rows
FROM (
    SELECT providername, coalesce(name, providername) AS canonical_name,
           coalesce(cyclic, false) AS ends_in_cycle, count(*) AS n_rows
    FROM games LEFT JOIN ends ON providername = origin
    WHERE providername IS NOT NULL GROUP BY ALL)"""
