-- uses: report_editions
SELECT report_day, overall_status, count(*) AS report_rows, count(DISTINCT emplid) AS people
FROM report_editions
WHERE origin = 'extract'
GROUP BY ALL
