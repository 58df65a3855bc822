"""DuckDB reference queries for the publishing jobs."""

from gamekin.plans.changes_sql import MERGED_SOURCES
from gamekin.plans.features_sql import DAMPED_STATISTICS
from gamekin.plans.model_sql import (
    CHANNELS,
    FEATURES,
    LABELS,
    NEAREST,
    SNAPSHOTS,
    SPECIAL_TAGS,
    SPECIALS,
    WITH_LISTS,
    listed_games_cte,
    pair_distances_cte,
    term_statistics,
    top,
    weights_cte,
)

RANKING = """
ranking AS (
    SELECT devicetype, a.gameid AS g1, b.gameid AS g2, a.providername,
           row_number() OVER (
               PARTITION BY devicetype, a.gameid
               ORDER BY distance, game2 DESC, b.gameid NULLS LAST, a.providername NULLS LAST
           )::INT AS rn
    FROM lists
    LEFT JOIN game_rows a ON a.walletgameid = game1
    LEFT JOIN game_rows b ON b.walletgameid = game2)"""

PUBLISHED_COLUMNS = (
    "g1, g2, providername, rn, tablename, brandid, countrycode, devicetype"
)

SIMILAR_GAMES_PUBLISH = f"""{WITH_LISTS}, {RANKING}
SELECT {PUBLISHED_COLUMNS}, '2024-01-01' AS rundate FROM ranking, customer_groups"""

PUBLISH_RESTART = f"""
SELECT devicetype, tablename, brandid, countrycode, rundate, count(*) AS n_rows,
       count(DISTINCT g1) AS n_g1, count(DISTINCT g2) AS n_g2, max(rn) AS max_rn
FROM ({SIMILAR_GAMES_PUBLISH}) GROUP BY ALL"""

PUBLISH_ADDED_GROUPS = f"SELECT * EXCLUDE (rundate, n_g2) FROM ({PUBLISH_RESTART})"

REPUBLISH_ONE_CHANNEL = f"""
SELECT * FROM ({SIMILAR_GAMES_PUBLISH}) WHERE devicetype = 'Desktop'
UNION ALL (
    WITH channels(devicetype) AS (VALUES ('Mobile')),
    {MERGED_SOURCES}, {FEATURES}, {NEAREST}, {RANKING}
    SELECT {PUBLISHED_COLUMNS}, '2024-02-01' FROM ranking, customer_groups)"""

SIMILAR_GAMES_PUBLISH_STRICT = f"""
WITH {CHANNELS}, {SNAPSHOTS}, {LABELS},
tagged_bag AS (FROM bag SEMI JOIN used_tags USING (devicetype, walletgameid)),
{term_statistics("tagged_bag")}, {weights_cte()}, {SPECIALS},
candidates AS (
    SELECT devicetype, walletgameid FROM used_tags SEMI JOIN games USING (walletgameid)
    WHERE walletgameid NOT IN (0, -1) GROUP BY ALL HAVING NOT bool_or(tagname = 'Minigame')),
{NEAREST},
main_listings AS (
    SELECT devicetype, walletgameid, gameid, providername FROM games, channels
    QUALIFY row_number() OVER (
        PARTITION BY devicetype, walletgameid
        ORDER BY if(contains(channel, devicetype), 0, 1), gameid, providername NULLS LAST) = 1)
SELECT game1, {PUBLISHED_COLUMNS}, '2024-01-01' AS rundate
FROM lists
JOIN main_listings a(devicetype, game1, g1, providername) USING (devicetype, game1)
JOIN main_listings b(devicetype, game2, g2, other_provider) USING (devicetype, game2),
(SELECT DISTINCT * FROM customer_groups)"""


def _trial_list_sql(stats_relation: str) -> str:
    return f"""
WITH channels(devicetype) AS (VALUES ('Desktop')),
tag_rows AS (FROM game_tags WHERE channel = 'Desktop'),
game_rows AS (FROM games WHERE channel = 'Desktop'),
{LABELS}, {term_statistics()}, {DAMPED_STATISTICS}, {weights_cte(stats_relation)},
specials AS (
    SELECT DISTINCT channel AS devicetype, walletgameid, tagname FROM tag_rows
    WHERE tagname IN {SPECIAL_TAGS}),
candidates AS (
    SELECT devicetype, walletgameid FROM used_tags
    EXCEPT SELECT channel, walletgameid FROM tag_rows WHERE tagname = 'Minigame'),
{listed_games_cte("top")}, {pair_distances_cte("listed")},
additive AS (SELECT * REPLACE (round(plain - 3 * shared, 6) AS distance) FROM pairs)
SELECT game1, game2, distance, rn FROM {top(20, "additive")}"""


SIMILAR_GAMES_TRIAL_LIST = _trial_list_sql("stats")

TRIAL_WEIGHT_TUNING = f"""
SELECT tuned.*, plain.distance AS undamped_distance, plain.rn AS undamped_rn
FROM ({_trial_list_sql("damped")}) tuned
LEFT JOIN ({SIMILAR_GAMES_TRIAL_LIST}) plain USING (game1, game2)"""

LISTING_RANKING = f"""{WITH_LISTS}, {RANKING}
SELECT g1, g2, providername, rn, devicetype FROM ranking"""

SERVING_LISTS = f"""{WITH_LISTS}, {RANKING}
SELECT devicetype, g1, coalesce(list(g2 ORDER BY rn) FILTER (g2 <> g1), [])[:50] AS g2_list,
       len(g2_list)::INT AS n_listed, '2024-01-01' AS rundate
FROM (SELECT devicetype, g1, g2, min(rn) AS rn FROM ranking WHERE g1 IS NOT NULL GROUP BY ALL)
GROUP BY devicetype, g1"""

RUN_LOG_COUNTS = f"""
WITH channels(devicetype) AS (VALUES ('Desktop'), ('Kiosk'), ('Mobile')),
{SNAPSHOTS}, {FEATURES}, {NEAREST}, {RANKING}
SELECT *, if(n_pairs = 0, 'error', 'ok') AS status
FROM (
    SELECT devicetype,
           coalesce((SELECT m FROM sizes WHERE devicetype = c.devicetype), 0) AS n_labelled,
           (SELECT count(*) FROM candidates WHERE devicetype = c.devicetype) AS n_candidates,
           (SELECT count(*) FROM lists WHERE devicetype = c.devicetype) AS n_pairs,
           (SELECT count(*) FROM ranking, customer_groups WHERE devicetype = c.devicetype)
               AS n_published
    FROM channels c)"""
