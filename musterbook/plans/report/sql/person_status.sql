-- uses: master_status, standardize_directory
SELECT emplid, overall_status, contracts, active_contracts,
       coalesce(badges, 0) AS badges, coalesce(active_badges, 0) AS active_badges,
       coalesce(accounts, 0) AS accounts, coalesce(active_accounts, 0) AS active_accounts,
       last_expire_date, last_logon
FROM (
    SELECT emplid, arg_min(overall_status, list_position(
        ['Active', 'Likely Inactive', 'Inactive Account', 'Inactive', 'Needs Review'], overall_status
    )) AS overall_status
    FROM master_status GROUP BY emplid
) JOIN (
    SELECT emplid, count(*) AS contracts, count(*) FILTER (empowhr_status = 'Active') AS active_contracts,
           max(expire_date) AS last_expire_date
    FROM standardize_contracts GROUP BY emplid
) USING (emplid) LEFT JOIN (
    SELECT emplid, count(*) AS badges, count(*) FILTER (piv_status = 'Active') AS active_badges
    FROM standardize_badges GROUP BY emplid
) USING (emplid) LEFT JOIN (
    SELECT emplid, count(*) AS accounts, count(*) FILTER (ad_account_status = 'Active') AS active_accounts,
           max(ad_last_logon) AS last_logon
    FROM standardize_directory GROUP BY emplid
) USING (emplid)
