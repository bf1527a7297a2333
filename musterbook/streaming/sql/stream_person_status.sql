-- uses: best_statuses
SELECT emplid, overall_status, count(ad_account_status) AS accounts,
       count(*) FILTER (ad_account_status = 'Active') AS active_accounts, max(ad_last_logon) AS last_logon
FROM best_statuses LEFT JOIN account_versions USING (origin, emplid)
WHERE origin = 'merged' AND report_day = DATE '2024-06-15'
GROUP BY ALL
