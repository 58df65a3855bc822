"""DuckDB reference queries for the reports."""

from gamekin.plans.model_sql import CLASSES, PROVIDERS, WITH_FEATURES, WITH_LISTS
from gamekin.plans.releases_sql import RANKING

NEIGHBOUR_EXPLANATIONS = f"""{WITH_LISTS},
common_terms AS (
    SELECT devicetype, game1, game2, list(term ORDER BY round(w1 * w2, 6) DESC, term) AS terms
    FROM lists
    JOIN weights a(devicetype, game1, term, tf1, w1) USING (devicetype, game1)
    JOIN weights b(devicetype, game2, term, tf2, w2) USING (devicetype, game2, term)
    WHERE term <> '' GROUP BY ALL),
common_tags AS (
    SELECT devicetype, game1, game2, list(tagname ORDER BY tagname) AS tags
    FROM specials a(devicetype, game1, tagname)
    JOIN specials b(devicetype, game2, tagname) USING (devicetype, tagname) GROUP BY ALL)
SELECT devicetype, game1, game2, rn, coalesce(len(terms), 0) AS n_shared,
       coalesce(terms[:3], []) AS top_terms, coalesce(tags, []) AS special_tags
FROM lists
LEFT JOIN common_terms USING (devicetype, game1, game2)
LEFT JOIN common_tags USING (devicetype, game1, game2)"""

TAG_SUGGESTIONS = f"""{WITH_LISTS},
carried AS (SELECT DISTINCT devicetype, walletgameid, tagname FROM used_tags),
voted AS (
    SELECT devicetype, game1 AS walletgameid, tagname, count(*)::INT AS votes, min(rn) AS best_rn
    FROM lists JOIN carried c(devicetype, game2, tagname) USING (devicetype, game2)
    WHERE rn <= 10 GROUP BY ALL)
SELECT * FROM voted ANTI JOIN carried USING (devicetype, walletgameid, tagname) WHERE votes >= 6"""

IDENTICAL_GAMES = f"""{WITH_FEATURES}
SELECT devicetype, walletgameid, min(walletgameid) OVER alike AS group_id,
       count(*) OVER alike AS group_size, len(entries) AS n_terms
FROM (
    SELECT devicetype, walletgameid, list((term, tf) ORDER BY term) AS entries
    FROM counts JOIN candidates USING (devicetype, walletgameid) GROUP BY ALL)
WINDOW alike AS (PARTITION BY devicetype, entries)
QUALIFY group_size > 1"""

OUTLIER_GAMES = f"""{WITH_LISTS}
SELECT *, row_number() OVER (
           PARTITION BY devicetype ORDER BY isolation DESC, walletgameid DESC)::INT AS place
FROM (
    SELECT devicetype, game1 AS walletgameid, arg_max(distance, rn) AS isolation,
           arg_min(game2, rn) AS nearest_game, arg_min(distance, rn) AS nearest_distance
    FROM lists WHERE rn <= 10 GROUP BY ALL)
QUALIFY place <= 100"""

RECOMMENDATION_EXPOSURE = f"""{WITH_LISTS}
SELECT *, times_listed / nullif(count(*) OVER (PARTITION BY devicetype) - 1, 0) AS share
FROM (
    SELECT c.devicetype, walletgameid, count(rn) AS times_listed,
           count(*) FILTER (rn <= 10) AS times_top10, min(rn) AS best_rn
    FROM candidates c LEFT JOIN lists l ON c.devicetype = l.devicetype AND walletgameid = game2
    GROUP BY ALL)"""

PROVIDER_EXPOSURE = f"""{WITH_LISTS}, {PROVIDERS}
SELECT *, n_games / sum(n_games) OVER (PARTITION BY devicetype) AS game_share,
       n_places / nullif(sum(n_places) OVER (PARTITION BY devicetype), 0) AS place_share
FROM (
    SELECT devicetype, provider, count(DISTINCT game2) AS n_games, count(rn) AS n_places,
           count(rn) FILTER (provider IS NOT DISTINCT FROM host) AS own_places
    FROM candidates c(devicetype, game2) LEFT JOIN lists USING (devicetype, game2)
    LEFT JOIN providers a(game1, host) USING (game1)
    LEFT JOIN providers b(game2, provider) USING (game2)
    GROUP BY ALL)"""

LIST_VARIETY = f"""{WITH_LISTS}, {PROVIDERS}, {CLASSES}
SELECT devicetype, game1 AS walletgameid, count(*)::INT AS n_shown,
       count(DISTINCT provider)::INT AS n_providers,
       count(DISTINCT classification)::INT AS n_classes
FROM lists
LEFT JOIN providers p(game2, provider) USING (game2)
LEFT JOIN classes c(game2, classification) USING (game2)
WHERE rn <= 10 GROUP BY ALL"""

CHANNEL_LIST_AGREEMENT = f"""{WITH_LISTS}
SELECT game1 AS walletgameid, len(desktop)::INT AS n_desktop, len(mobile)::INT AS n_mobile,
       len(common)::INT AS n_common, n_common / (n_desktop + n_mobile - n_common) AS jaccard,
       list_avg([abs(list_position(desktop, g) - list_position(mobile, g)) FOR g IN common])
           AS mean_rank_gap,
       desktop[1] = mobile[1] AS same_first
FROM (
    SELECT *, list_intersect(desktop, mobile) AS common
    FROM (
        SELECT game1, list(game2 ORDER BY rn) FILTER (devicetype = 'Desktop') AS desktop,
               list(game2 ORDER BY rn) FILTER (devicetype = 'Mobile') AS mobile
        FROM lists GROUP BY ALL HAVING count(DISTINCT devicetype) = 2))"""

BONUS_SWEEP = f"""{WITH_LISTS},
settings(rule, bonus) AS (
    VALUES ('once', 0), ('once', 1), ('once', 3), ('once', 6), ('additive', 3)),
swept AS (
    SELECT devicetype, rule, bonus, game1, game2, shared,
           round(plain - bonus * if(rule = 'once', sign(shared), shared), 6) AS adjusted,
           row_number() OVER (
               PARTITION BY devicetype, rule, bonus, game1 ORDER BY adjusted, game2 DESC) AS place
    FROM pairs, settings QUALIFY place <= 50)
SELECT devicetype, rule, bonus, count(*) AS n_pairs, count(rn) AS kept_pairs,
       count(*) FILTER (shared > 0) AS special_pairs,
       count(*) FILTER (adjusted < 0) AS negative_pairs,
       count(*) FILTER (place = 1 AND rn IS DISTINCT FROM 1) AS changed_first
FROM swept LEFT JOIN lists USING (devicetype, game1, game2) GROUP BY ALL"""

PUBLISHED_LIST_AUDIT = f"""{WITH_LISTS}, {RANKING},
offered AS (
    SELECT DISTINCT devicetype, gameid AS g2, true AS is_offered
    FROM games JOIN channels ON contains(channel, devicetype))
SELECT devicetype, count(*) AS n_rows, count(*) - count(g1) AS null_g1,
       count(*) - count(g2) AS null_g2, count(*) FILTER (rn > 50) AS beyond_50,
       count(g1 || ' ' || g2) - count(DISTINCT g1 || ' ' || g2) AS repeated_rows,
       count(g2) - count(is_offered) AS off_channel
FROM ranking LEFT JOIN offered USING (devicetype, g2) GROUP BY ALL"""
