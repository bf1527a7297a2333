-- uses: published_editions
SELECT * EXCLUDE (origin, report_day)
FROM published_editions
WHERE origin = 'extract' AND report_day = DATE '2024-06-15'
