"""DuckDB SQL reference implementations of corpus jobs, used by tests to verify job output."""

_WORDS_CTE = r"""
texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
"""


def _build_windows_cte(width: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER onward AS passage FROM words
    WINDOW onward AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
    QUALIFY count(*) OVER onward = {width})
"""


QUALITY_REPORT = rf"""
WITH {_WORDS_CTE}, {_build_windows_cte(8)},
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) t(step)
    GROUP BY doc_id),
counts AS (
    SELECT doc_id, text, len(words) AS n_words, coalesce(n, 0) AS n_repeat_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_echoes,
        [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (base_failed
        OR n_symbols > 0.1::DOUBLE * n_words
        OR len(regexp_extract_all(text, '\p{{Lu}}')) > 0.3::DOUBLE * length(text)
        OR len(regexp_extract_all(text, '[0-9]')) > 0.3::DOUBLE * length(text)
        OR n_echoes > 0.3::DOUBLE * n_words
        OR word_chars / n_words NOT BETWEEN 2 AND 15
        OR length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), ''))
            > 0.3::DOUBLE * length(text)
        OR len(regexp_extract_all(text, '(?m)(\.\.\.|…)$')) > greatest(0.3::DOUBLE * len(lines), 2)
        OR contains(lower(text), 'lorem ipsum')) AS kept
FROM counts
"""

REPEATED_PASSAGE_REPORT = f"""
WITH {_WORDS_CTE}, {_build_windows_cte(13)},
removed AS (
    SELECT DISTINCT doc_id, place + step AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
        range(13) t(step)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
