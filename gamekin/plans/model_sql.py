"""Brute-force reference implementation of the similarity model in DuckDB SQL.

The `*_sql` modules define the expected output of the corresponding jobs; the tests compare the two.
Their queries are composed from these CTEs, which read `tag_rows` and `game_rows`.
"""

WHITESPACE = r"'[ \t\n\v\f\r]'"
SPECIAL_TAGS = "('Massive Symbols', 'Cascade', 'Colossal Reels', 'Reel control')"

CHANNELS = "channels(devicetype) AS (VALUES ('Desktop'), ('Mobile'))"
SNAPSHOTS = "tag_rows AS (FROM game_tags), game_rows AS (FROM games)"

LABELS = """
used_tags AS (
    SELECT devicetype, walletgameid, tagname, channel
    FROM tag_rows JOIN channels ON contains(channel, devicetype)
    WHERE walletgameid IS NOT NULL AND tagname <> '' AND classification <> ''),
used_games AS (
    SELECT devicetype, walletgameid,
           coalesce(if(providername = 'Nyx', 'NyxCasino', providername), 'null') AS provider,
           classification, count(*) AS n_listings
    FROM game_rows JOIN channels ON contains(channel, devicetype)
    WHERE walletgameid <> 0 AND classification <> ''
    GROUP BY ALL),
bag AS (
    SELECT devicetype, walletgameid, 'tag' AS origin, tagname AS label FROM used_tags
    UNION ALL SELECT devicetype, walletgameid, 'classification', classification FROM used_games
    UNION ALL SELECT devicetype, walletgameid, 'provider', provider FROM used_games)"""


def term_statistics(labels_table: str = "bag") -> str:
    """Build the `counts`, `sizes` and `stats` CTEs from a table of labels."""
    return f"""
counts AS (
    SELECT devicetype, walletgameid, term, count(*) AS tf
    FROM (SELECT *, unnest(regexp_split_to_array(lower(label), {WHITESPACE})) AS term FROM {labels_table})
    GROUP BY ALL),
sizes AS (SELECT devicetype, count(DISTINCT walletgameid) AS m FROM counts GROUP BY ALL),
stats AS (
    SELECT devicetype, term, count(*) AS df, m, ln((m + 1) / (count(*) + 1)) AS idf
    FROM counts JOIN sizes USING (devicetype)
    GROUP BY devicetype, term, m)"""


def weights_cte(statistics_table: str = "stats") -> str:
    """Build the `weights` CTE from a table of term statistics."""
    return f"""
weights AS (
    SELECT devicetype, walletgameid, term, tf, tf * idf AS weight
    FROM counts JOIN {statistics_table} USING (devicetype, term))"""


SPECIALS = f"""
specials AS (
    SELECT DISTINCT devicetype, walletgameid, tagname FROM used_tags
    WHERE tagname IN {SPECIAL_TAGS})"""

CANDIDATES = f"""{SPECIALS},
candidates AS (
    SELECT devicetype, walletgameid FROM used_tags WHERE walletgameid <> -1
    EXCEPT
    SELECT devicetype, walletgameid FROM used_tags
    WHERE tagname = 'Minigame' AND channel = devicetype)"""


def pair_distances_cte(
    queries_table: str = "candidates",
    weights_table: str = "weights",
    special_tags_table: str = "specials",
) -> str:
    """Build the `pairs` CTE of distances from each query game to every candidate.

    `weights_table` and `special_tags_table` apply to the query side only.
    """
    return f"""
query_squares AS (
    SELECT devicetype, walletgameid AS game1, sum(weight * weight) AS square1
    FROM {weights_table} SEMI JOIN {queries_table} USING (devicetype, walletgameid) GROUP BY ALL),
candidate_squares AS (
    SELECT devicetype, walletgameid AS game2, sum(weight * weight) AS square2
    FROM weights SEMI JOIN candidates USING (devicetype, walletgameid) GROUP BY ALL),
dots AS (
    SELECT devicetype, a.walletgameid AS game1, b.walletgameid AS game2,
           sum(a.weight * b.weight) AS dot
    FROM (FROM {weights_table} SEMI JOIN {queries_table} USING (devicetype, walletgameid)) a
    JOIN weights b USING (devicetype, term) GROUP BY ALL),
shares AS (
    SELECT devicetype, a.walletgameid AS game1, b.walletgameid AS game2, count(*) AS n
    FROM {special_tags_table} a JOIN specials b USING (devicetype, tagname) GROUP BY ALL),
pairs AS (
    SELECT devicetype, game1, game2,
           sqrt(abs(round(square1 + square2 - 2 * coalesce(dot, 0), 10))) AS plain,
           coalesce(n, 0)::INT AS shared,
           round(plain - 3 * sign(shared), 6) AS distance,
           round(dot / nullif(sqrt(square1 * square2), 0), 6) AS similarity
    FROM query_squares JOIN candidate_squares USING (devicetype)
    LEFT JOIN dots USING (devicetype, game1, game2)
    LEFT JOIN shares USING (devicetype, game1, game2)
    WHERE game1 <> game2)"""


def top(k: int, pairs_table: str = "pairs", order_by: str = "distance") -> str:
    """Build a subquery for the top `k` pairs per channel and `game1`, ranked in `rn`."""
    return f"""(
    SELECT *,
           row_number() OVER (
               PARTITION BY devicetype, game1 ORDER BY {order_by}, game2 DESC)::INT AS rn
    FROM {pairs_table} QUALIFY rn <= {k})"""


def listed_games_cte(list_name: str) -> str:
    """Build the `listed` CTE, with one row per channel and game on a curated list."""
    return f"""
listed AS (
    SELECT DISTINCT devicetype, walletgameid FROM listed_games, channels
    WHERE listname = '{list_name}')"""


PROVIDERS = """
providers AS (
    SELECT walletgameid, min(if(providername = 'Nyx', 'NyxCasino', providername)) AS provider
    FROM games WHERE providername <> '' GROUP BY ALL)"""

CLASSES = """
classes AS (
    SELECT walletgameid, min(classification) AS classification
    FROM games WHERE classification <> '' GROUP BY ALL)"""

FEATURES = f"{LABELS}, {term_statistics()}, {weights_cte()}, {CANDIDATES}"
NEAREST = f"""{pair_distances_cte()},
lists AS (SELECT devicetype, game1, game2, distance, rn FROM {top(50)})"""

WITH_FEATURES = f"WITH {CHANNELS}, {SNAPSHOTS}, {FEATURES}"
WITH_LISTS = f"{WITH_FEATURES}, {NEAREST}"


def neighbour_lists_subquery(source_ctes: str) -> str:
    """Build a subquery for the production neighbour lists over custom `tag_rows` and `game_rows`."""
    return f"(WITH {CHANNELS}, {source_ctes}, {FEATURES}, {NEAREST} FROM lists)"
