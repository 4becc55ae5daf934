"""DuckDB reference SQL for the corpus queries that can be expressed in plain SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred"""

DOCUMENT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, place, line,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS place
          FROM documents)
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, place, line,
           count(DISTINCT doc_id) OVER (PARTITION BY lines.source, content) AS pages,
           content <> '' AND pages >= 5 AND pages / site_pages > 0.02 AS dropped
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source AS host,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')
       END AS text,
       count(line) AS n_lines, count(line) FILTER (dropped) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source"""
