-- uses: report_editions
SELECT emplid, rule_no::INTEGER AS rule_no, note, count(*) AS fitting_rows,
       count(*) FILTER (note = review_notes) AS shown_rows
FROM (
    SELECT emplid, review_notes, unnest(notes) AS note, generate_subscripts(notes, 1) AS rule_no
    FROM report_editions WHERE origin = 'extract' AND report_day = DATE '2024-06-15'
)
WHERE note IS NOT NULL
GROUP BY ALL
