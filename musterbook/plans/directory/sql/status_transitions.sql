-- uses: best_statuses
SELECT emplid, earlier.overall_status AS old_status, later.overall_status AS new_status,
       (earlier.has_contract AND NOT later.has_contract)::INTEGER AS contract_lapsed
FROM (FROM best_statuses WHERE origin = 'extract' AND report_day = DATE '2024-06-15') earlier
JOIN (FROM best_statuses WHERE origin = 'merged' AND report_day = DATE '2024-06-29') later USING (emplid)
WHERE old_status <> new_status
