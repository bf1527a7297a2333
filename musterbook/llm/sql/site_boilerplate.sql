WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, count(*) OVER (PARTITION BY source) AS host_pages,
        CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines
    FROM documents
), placed AS (
    SELECT page, source, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages
), counted AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare, count(DISTINCT page) OVER (PARTITION BY source, bare) AS on_pages
    FROM placed
), kept AS (
    SELECT page, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS content
    FROM counted WHERE bare = '' OR on_pages < 5 OR on_pages / host_pages <= 0.02 GROUP BY page
)
SELECT doc_id, len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_dropped,
    CASE WHEN text IS NOT NULL THEN coalesce(content, '') END AS text
FROM pages LEFT JOIN kept USING (page)
