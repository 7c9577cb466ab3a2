"""DuckDB reference queries for the text jobs that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split_lines AS (
    SELECT doc_id, source,
           unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS position
    FROM documents
),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS trimmed FROM split_lines),
totals AS (SELECT source, count(*) AS n_source_pages FROM documents GROUP BY source),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, trimmed) AS n_pages FROM lines
),
judged AS (
    SELECT doc_id, line, position,
           trimmed <> '' AND n_pages >= 3 AND n_pages / n_source_pages > 0.02 AS is_boilerplate
    FROM counted JOIN totals ON counted.source IS NOT DISTINCT FROM totals.source
),
cleaned AS (
    SELECT doc_id,
           coalesce(
               string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_boilerplate), ''
           ) AS kept,
           count(*) FILTER (is_boilerplate) AS n_removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, kept AS text, CAST(coalesce(n_removed, 0) AS INTEGER) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
