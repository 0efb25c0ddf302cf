"""DuckDB versions of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), common AS (
    SELECT l.source, trimmed
    FROM lines l JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
    WHERE trimmed <> ''
    GROUP BY l.source, trimmed, site_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / site_pages > 0.02
), rebuilt AS (
    SELECT doc_id, count(c.trimmed) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (c.trimmed IS NULL), '') AS text
    FROM lines l LEFT JOIN common c ON l.source IS NOT DISTINCT FROM c.source AND l.trimmed = c.trimmed
    GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
