"""DuckDB reference queries for the text and embedding similarity searches."""

from gamekin.plans.model_sql import WHITESPACE

# CTEs that compute the squared norms and dot product of every pair in `texts(id, terms)`.
TEXT_PAIRS = """
counts AS (
    SELECT id, term, count(*) AS tf
    FROM (SELECT id, unnest(terms) AS term FROM texts) GROUP BY ALL),
weights AS (
    SELECT id, term, tf, count(*) OVER (PARTITION BY term) AS df,
           tf * ln(((SELECT count(*) FROM texts) + 1) / (df + 1)) AS w
    FROM counts),
squares AS (
    SELECT id, fsum(w * w) AS square, md5(string_agg(term || ' ' || tf, ' ' ORDER BY term)) AS bag
    FROM weights GROUP BY ALL),
dots AS (
    SELECT a.id AS id1, b.id AS id2, fsum(a.w * b.w) AS dot
    FROM weights a JOIN weights b USING (term) GROUP BY ALL),
pairs AS (
    FROM squares a(id1, square1, bag1) JOIN squares b(id2, square2, bag2) ON id1 <> id2
    LEFT JOIN dots USING (id1, id2))"""

DOCUMENT_NEIGHBOURS = f"""
WITH texts AS (
    SELECT doc_id AS id, flatten(list(regexp_split_to_array(lower(label), {WHITESPACE}))) AS terms
    FROM (SELECT doc_id, unnest([text, lang, source]) AS label FROM documents WHERE text <> '')
    WHERE label IS NOT NULL GROUP BY ALL),
{TEXT_PAIRS}
SELECT id1 AS doc_id, id2 AS neighbour_id,
       if(bag1 = bag2, 0,
          round(sqrt(abs(square1 + square2 - 2 * coalesce(dot, 0))), 6)) AS distance,
       row_number() OVER (PARTITION BY id1 ORDER BY distance, id2 DESC)::INT AS rn
FROM pairs QUALIFY rn <= 20"""

UNTAGGED_GAME_NEIGHBOURS = rf"""
WITH texts AS (
    SELECT walletgameid AS id,
           regexp_extract_all(lower(min(description)), '[\p{{L}}\p{{Nd}}]+') AS terms
    FROM games WHERE walletgameid NOT IN (0, -1) AND description <> '' GROUP BY walletgameid),
tagged AS (
    SELECT walletgameid FROM game_tags
    WHERE walletgameid IS NOT NULL AND tagname <> '' AND classification <> ''),
{TEXT_PAIRS}
SELECT id1 AS game1, id2 AS game2,
       round(dot / nullif(sqrt(square1 * square2), 0), 6) AS similarity,
       row_number() OVER (PARTITION BY id1 ORDER BY similarity DESC, id2 DESC)::INT AS rn
FROM pairs WHERE id1 NOT IN (FROM tagged) AND id2 IN (FROM tagged) AND similarity > 0
QUALIFY rn <= 10"""

WITH_EMBEDDING_PAIRS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS point, label FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_distance(a.point, b.point) AS plain,
           a.label = b.label AS same_label
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id)"""

EMBEDDING_NEIGHBOURS = f"""{WITH_EMBEDDING_PAIRS}
SELECT vec_id, neighbour_id, round(plain - if(same_label, 3, 0), 6) AS distance,
       row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id DESC)::INT AS rn
FROM pairs QUALIFY rn <= 20"""
