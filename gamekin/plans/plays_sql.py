"""DuckDB reference queries defining the expected output of the play event jobs."""

from gamekin.plans.model_sql import WITH_LISTS, top

TEST_PERIOD_START = "TIMESTAMPTZ '2024-01-25 00:00:00+00'"

LISTING_GAMES = """
listing_games AS (
    SELECT gameid, min(walletgameid) AS walletgameid FROM games
    WHERE walletgameid NOT IN (0, -1) GROUP BY ALL)"""

WITH_PLAYS = f"""{WITH_LISTS}, {LISTING_GAMES},
plays AS (
    SELECT DISTINCT * FROM game_plays JOIN listing_games USING (gameid)
    JOIN candidates USING (devicetype, walletgameid) WHERE playerid IS NOT NULL)"""


def _co_played_cte(plays_source: str) -> str:
    return f"""
played AS (
    SELECT *, count(*) OVER (PARTITION BY devicetype, walletgameid) AS audience
    FROM (SELECT DISTINCT devicetype, playerid, walletgameid FROM {plays_source})),
together AS (
    SELECT devicetype, a.walletgameid AS game1, b.walletgameid AS game2, count(*) AS n_both,
           round(count(*) / sqrt(max(a.audience * b.audience)), 6) AS similarity
    FROM played a JOIN played b USING (devicetype, playerid)
    WHERE a.walletgameid <> b.walletgameid GROUP BY ALL HAVING count(*) >= 2),
co_played AS {top(50, "together", "similarity DESC")}"""


CO_PLAYED_GAMES = f"""{WITH_PLAYS}, {_co_played_cte("plays")}
SELECT co_played.*, lists.rn AS content_rn
FROM co_played LEFT JOIN lists USING (devicetype, game1, game2)"""

NEXT_PLAY_EVALUATION = f"""{WITH_PLAYS}, {_co_played_cte(f"plays WHERE playedat < {TEST_PERIOD_START}")},
moves AS (
    SELECT devicetype, lag(walletgameid) OVER visit AS game1, walletgameid AS game2 FROM plays
    WINDOW visit AS (PARTITION BY devicetype, playerid ORDER BY playedat, playid)
    QUALIFY game1 <> game2 AND impressionid IS NULL AND playedat >= {TEST_PERIOD_START}
        AND epoch_us(playedat) - epoch_us(lag(playedat) OVER visit) <= 1800000000),
popular AS (
    SELECT *, row_number() OVER (PARTITION BY devicetype ORDER BY audience DESC, game2 DESC) AS rn
    FROM (SELECT DISTINCT devicetype, walletgameid AS game2, audience FROM played)),
places AS (
    SELECT devicetype, 'content' AS method, rn FROM moves NATURAL LEFT JOIN lists
    UNION ALL SELECT devicetype, 'co_played', rn FROM moves NATURAL LEFT JOIN co_played
    UNION ALL SELECT devicetype, 'popular', rn FROM moves NATURAL LEFT JOIN popular)
SELECT devicetype, method, k, count(*) AS n_moves, count(*) FILTER (rn <= k) AS n_hits,
       n_hits / n_moves AS hit_rate, avg(if(rn <= k, 1 / rn, 0)) AS mrr
FROM places, (VALUES (1), (10), (50)) lengths(k) GROUP BY devicetype, method, k"""

PLAYER_RECOMMENDATIONS = f"""{WITH_PLAYS},
points AS (
    SELECT plays.devicetype, playerid, game1, game2, sum(51 - rn)::BIGINT AS points
    FROM plays JOIN lists ON plays.devicetype = lists.devicetype AND walletgameid = game1
    GROUP BY ALL),
scores AS (
    SELECT devicetype, playerid, game2 AS walletgameid, sum(points)::BIGINT AS score,
           first(game1 ORDER BY points DESC, game1 DESC) AS because_of
    FROM points GROUP BY ALL)
SELECT *, row_number() OVER (
              PARTITION BY devicetype, playerid ORDER BY score DESC, walletgameid DESC)::INT AS rn
FROM scores ANTI JOIN plays USING (playerid, walletgameid) QUALIFY rn <= 10"""
