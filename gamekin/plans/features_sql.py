"""DuckDB reference queries defining the expected output of the feature jobs."""

from gamekin.plans.model_sql import WHITESPACE, WITH_FEATURES, listed_games_cte

DAMPED_STATISTICS = f"""
pseudo_documents AS (
    SELECT 'provider' AS listname, 'p' || range AS document FROM range(200)
    UNION ALL SELECT 'tag', 't' || range FROM range(300)),
damped AS (
    SELECT devicetype, term, count(DISTINCT document) AS df, sizes.m + 500 AS m,
           ln((sizes.m + 501) / (count(DISTINCT document) + 1)) AS idf
    FROM (
        SELECT devicetype, walletgameid::VARCHAR AS document, term FROM counts
        UNION ALL
        SELECT devicetype, document, unnest(regexp_split_to_array(lower(label), {WHITESPACE}))
        FROM damped_labels JOIN pseudo_documents USING (listname), channels)
    JOIN sizes USING (devicetype)
    GROUP BY devicetype, term, sizes.m)"""

GAME_LABEL_BAGS = f"""{WITH_FEATURES}
SELECT devicetype, walletgameid, list(label ORDER BY label) AS labels,
       list(n ORDER BY label) AS label_counts, sum(n)::BIGINT AS n_labels,
       sum(as_tag)::BIGINT AS n_tags
FROM (
    SELECT devicetype, walletgameid, label, count(*) AS n, count_if(origin = 'tag') AS as_tag
    FROM bag GROUP BY ALL)
GROUP BY ALL"""

GAME_LABEL_TEXTS = f"""{WITH_FEATURES}
SELECT devicetype, walletgameid, (place - 1) // 10000 + 1 AS part,
       string_agg(label, ' ' ORDER BY label) AS text
FROM (
    SELECT *, row_number() OVER (PARTITION BY devicetype, walletgameid ORDER BY label) AS place
    FROM bag)
GROUP BY ALL"""

PROVIDER_CLASS_COUNTS = f"{WITH_FEATURES} SELECT * FROM used_games"

LABEL_VOCABULARY = f"""{WITH_FEATURES}
SELECT devicetype, origin, label, count(*) AS n_uses, count(DISTINCT walletgameid) AS n_games
FROM bag GROUP BY ALL"""

TFIDF_WEIGHTS = f"{WITH_FEATURES} SELECT * FROM weights"

TERM_IDF = f"{WITH_FEATURES} SELECT * FROM stats"

DAMPED_IDF = f"""{WITH_FEATURES}, {DAMPED_STATISTICS}
SELECT damped.*, stats.idf AS plain_idf FROM damped LEFT JOIN stats USING (devicetype, term)"""

SAMPLE_GAME_VECTORS = f"""{WITH_FEATURES}, {listed_games_cte("sample")}
SELECT devicetype, walletgameid, count(term) > 0 AS found,
       list(term ORDER BY term) FILTER (term IS NOT NULL) AS terms,
       list(weight ORDER BY term) FILTER (term IS NOT NULL) AS weights,
       sqrt(sum(weight * weight)) AS norm
FROM listed LEFT JOIN weights USING (devicetype, walletgameid) GROUP BY ALL"""
