"""DuckDB reference queries for the exact nearest-neighbour jobs."""

from gamekin.plans.features_sql import DAMPED_STATISTICS
from gamekin.plans.model_sql import (
    CANDIDATES,
    CHANNELS,
    CLASSES,
    LABELS,
    PROVIDERS,
    SNAPSHOTS,
    WITH_FEATURES,
    WITH_LISTS,
    listed_games_cte,
    pair_distances_cte,
    term_statistics,
    top,
    weights_cte,
)

SIMILAR_GAMES_TOP50 = f"{WITH_LISTS} SELECT * FROM lists"

SINGLE_GAME_NEIGHBOURS = f"""{WITH_FEATURES}, {listed_games_cte("spot")}, {pair_distances_cte("listed")}
SELECT devicetype, game1, game2, distance, rn FROM {top(10)}"""

TOP_GAME_DISTANCES = f"""{WITH_FEATURES}, {listed_games_cte("top")}, {pair_distances_cte("listed")}
SELECT devicetype, game1, game2, round(plain, 6) AS plain_distance, shared AS shared_special,
       distance, round(plain - 3 * shared, 6) AS additive_distance
FROM pairs"""

DAMPED_SIMILAR_GAMES = f"""
WITH {CHANNELS}, {SNAPSHOTS}, {LABELS}, {term_statistics()}, {DAMPED_STATISTICS},
{weights_cte("damped")}, {CANDIDATES}, {pair_distances_cte()}
SELECT devicetype, game1, game2, distance, rn FROM {top(20)}"""

GAMES_WITHIN_RADIUS = f"""{WITH_LISTS}
SELECT devicetype, game1, game2, distance, shared AS shared_special
FROM pairs WHERE game1 < game2 AND distance <= 6"""

SIMILAR_GAMES_COSINE = f"""{WITH_LISTS}
SELECT devicetype, game1, game2, similarity, rn
FROM {top(50, "pairs WHERE similarity > 0", "similarity DESC")}"""

SIMILAR_GAMES_PROVIDER_CAPPED = f"""{WITH_LISTS}, {PROVIDERS},
capped AS (
    FROM pairs LEFT JOIN providers ON game2 = walletgameid
    QUALIFY row_number() OVER (
        PARTITION BY devicetype, game1, provider ORDER BY distance, game2 DESC) <= 3)
SELECT devicetype, game1, game2, provider, distance, rn FROM {top(20, "capped")}"""

SIMILAR_GAMES_SAME_CLASS = f"""{WITH_LISTS}, {CLASSES},
alike AS (
    SELECT pairs.*, a.classification
    FROM pairs JOIN classes a ON a.walletgameid = game1 JOIN classes b ON b.walletgameid = game2
    WHERE a.classification = b.classification)
SELECT devicetype, classification, game1, game2, distance, rn FROM {top(20, "alike")}"""

MOBILE_SUBSTITUTES = f"""{WITH_FEATURES},
missing AS (
    SELECT 'Mobile' AS devicetype, walletgameid FROM candidates WHERE devicetype = 'Desktop'
    EXCEPT FROM candidates),
moved_weights AS (
    SELECT devicetype, walletgameid, term, tf * ln((sizes.m + 1) / (coalesce(df, 0) + 1)) AS weight
    FROM (SELECT * REPLACE ('Mobile' AS devicetype) FROM counts c WHERE c.devicetype = 'Desktop')
    JOIN sizes USING (devicetype) LEFT JOIN stats USING (devicetype, term)),
moved_specials AS (
    SELECT * REPLACE ('Mobile' AS devicetype) FROM specials s WHERE s.devicetype = 'Desktop'),
{pair_distances_cte("missing", "moved_weights", "moved_specials")}
SELECT game1, game2, distance, rn FROM {top(10)}"""

SIMILAR_PROVIDERS = f"""{WITH_FEATURES}, {PROVIDERS},
ranges AS (
    SELECT *, count(*) OVER (PARTITION BY devicetype, provider) AS n_games
    FROM candidates JOIN providers USING (walletgameid)),
profiles AS (
    SELECT devicetype, provider, n_games, term, sum(weight) / n_games AS weight
    FROM ranges JOIN weights USING (devicetype, walletgameid)
    GROUP BY devicetype, provider, n_games, term),
squares AS (
    SELECT devicetype, provider, n_games, sum(weight * weight) AS square
    FROM profiles GROUP BY ALL),
dots AS (
    SELECT devicetype, a.provider AS provider1, b.provider AS provider2,
           sum(a.weight * b.weight) AS dot
    FROM profiles a JOIN profiles b USING (devicetype, term) GROUP BY ALL)
SELECT devicetype, provider1, provider2, n_games1, n_games2,
       round(sqrt(abs(round(square1 + square2 - 2 * coalesce(dot, 0), 10))), 6) AS distance,
       row_number() OVER (
           PARTITION BY devicetype, provider1 ORDER BY distance, provider2)::INT AS rn
FROM squares a(devicetype, provider1, n_games1, square1)
JOIN squares b(devicetype, provider2, n_games2, square2) USING (devicetype)
LEFT JOIN dots USING (devicetype, provider1, provider2)
WHERE provider1 <> provider2 QUALIFY rn <= 5"""
