"""Brute-force DuckDB reference implementations of the corpus queries, for tests on small tables."""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS content
    FROM words
), judged AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY content) > 1 AS repeated FROM windows
), marked AS (
    SELECT row_no, word, place, bool_or(repeated) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (row_no)
GROUP BY row_no, doc_id
"""

LINE_DEDUP_SQL = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT row_no, source, site_pages, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM pages WHERE text <> ''
), counted AS (
    SELECT *, count(DISTINCT row_no) OVER (PARTITION BY source, bare) AS line_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
), judged AS (
    SELECT row_no, line, place, bare <> '' AND line_pages >= 3 AND 50 * line_pages > site_pages AS dropped FROM counted
)
SELECT doc_id, source, count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       CASE WHEN pages.text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS text
FROM pages LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id, source, pages.text
"""
