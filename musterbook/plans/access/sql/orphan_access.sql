-- uses: standardize_contracts, standardize_badges, standardize_directory
SELECT emplid, coalesce(badges, 0) AS active_badges, coalesce(accounts, 0) AS active_accounts,
       coalesce(areas, '') AS mission_areas, last_logon
FROM (
    SELECT emplid, count(*) AS badges, string_agg(DISTINCT mission_area, ',' ORDER BY mission_area) AS areas
    FROM standardize_badges WHERE piv_status = 'Active' GROUP BY emplid
) FULL JOIN (
    SELECT emplid, count(*) AS accounts, max(ad_last_logon) AS last_logon
    FROM standardize_directory WHERE ad_account_status = 'Active' GROUP BY emplid
) USING (emplid)
WHERE emplid IS NOT NULL AND emplid NOT IN (SELECT emplid FROM standardize_contracts WHERE emplid IS NOT NULL)
