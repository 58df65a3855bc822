"""DuckDB reference queries defining the expected k-NN classification results."""

from gamekin.plans.model_sql import CHANNELS, CLASSES, FEATURES, NEAREST

WITH_VOTES = f"""
WITH {CHANNELS}, tag_rows AS (FROM game_tags), game_rows AS (FROM games WHERE false),
{FEATURES}, {NEAREST}, {CLASSES},
tried(k) AS (VALUES (1), (3), (5), (10), (20), (50)),
tallies AS (
    SELECT devicetype, game1, k, classification, count(*) AS votes, min(rn) AS closest
    FROM lists JOIN classes ON game2 = walletgameid JOIN tried ON rn <= k GROUP BY ALL),
winners AS (
    SELECT *, sum(votes) OVER (PARTITION BY devicetype, game1, k) AS n_voters FROM tallies
    QUALIFY row_number() OVER (PARTITION BY devicetype, game1, k ORDER BY votes DESC, closest) = 1),
outcomes AS (
    SELECT devicetype, game1 AS walletgameid, k, actual, classification AS predicted,
           coalesce(votes, 0)::INT AS votes, coalesce(n_voters, 0)::INT AS n_voters
    FROM (FROM candidates c(devicetype, game1), tried)
    LEFT JOIN classes own(game1, actual) USING (game1)
    LEFT JOIN winners USING (devicetype, game1, k))"""

NEIGHBOUR_CLASS_VOTE = f"{WITH_VOTES} SELECT * EXCLUDE (k) FROM outcomes WHERE k = 10"

NEIGHBOUR_COUNT_TUNING = f"""{WITH_VOTES}
SELECT *, n_correct / n_games AS accuracy,
       row_number() OVER (PARTITION BY devicetype ORDER BY n_correct DESC, k) = 1 AS is_best
FROM (
    SELECT devicetype, k, count(*) AS n_games, count(*) FILTER (predicted = actual) AS n_correct
    FROM outcomes WHERE actual IS NOT NULL GROUP BY ALL)"""
