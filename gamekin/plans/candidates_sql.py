"""DuckDB reference queries for the candidate jobs."""

from gamekin.plans.model_sql import WITH_FEATURES

CANDIDATE_GAMES = f"""{WITH_FEATURES}
SELECT devicetype, walletgameid, count(*) AS n_tag_rows,
       max(tagname = 'Massive Symbols')::INT AS has_massive_symbols,
       max(tagname = 'Cascade')::INT AS has_cascade,
       max(tagname = 'Colossal Reels')::INT AS has_colossal_reels,
       max(tagname = 'Reel control')::INT AS has_reel_control,
       max(tagname = 'Minigame')::INT AS has_minigame
FROM used_tags JOIN candidates USING (devicetype, walletgameid) GROUP BY ALL"""

SPECIAL_BONUS_REACH = f"""{WITH_FEATURES},
carried AS (FROM specials JOIN candidates USING (devicetype, walletgameid)),
sharing AS (
    SELECT devicetype, a.walletgameid, b.walletgameid AS partner, count(*) AS n
    FROM carried a JOIN carried b USING (devicetype, tagname)
    WHERE a.walletgameid <> b.walletgameid GROUP BY ALL)
SELECT devicetype, walletgameid, count(n) AS partners, count(*) FILTER (n > 1) AS multi_partners,
       -3 * count(n) AS once_total, (-3 * coalesce(sum(n), 0))::BIGINT AS additive_total
FROM candidates LEFT JOIN sharing USING (devicetype, walletgameid) GROUP BY ALL"""
