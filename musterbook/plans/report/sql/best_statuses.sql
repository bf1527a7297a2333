-- uses: report_editions
SELECT origin, report_day, emplid, bool_or(is_running) AS has_contract,
       arg_min(overall_status, list_position(
           ['Active', 'Likely Inactive', 'Inactive Account', 'Inactive', 'Needs Review'], overall_status
       )) AS overall_status
FROM report_editions
WHERE emplid IS NOT NULL
GROUP BY origin, report_day, emplid
