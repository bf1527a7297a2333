-- uses: standardize_contracts, standardize_directory
SELECT date_trunc('month', ended)::DATE AS end_month, count(*) AS leavers, count(*) FILTER (enabled) AS still_enabled,
       median(days::DOUBLE) AS median_lag_days, max(days)::INTEGER AS max_lag_days
FROM (
    SELECT *, CASE WHEN NOT enabled AND changed IS NOT NULL THEN greatest(changed::DATE - ended, 0) END AS days
    FROM (SELECT emplid, max(expire_date) AS ended FROM standardize_contracts GROUP BY emplid)
    JOIN (
        SELECT emplid, bool_or(ad_account_status = 'Active') AS enabled, max(ad_last_modified) AS changed
        FROM standardize_directory GROUP BY emplid
    ) USING (emplid)
    WHERE ended < DATE '2024-06-15'
)
GROUP BY ALL
