-- uses: employee_numbers, directory_upsert
-- Standardized accounts as extracted, after merging the change feed, and update by update.
SELECT origin, update_id, is_deleted, emplid, displayname, samaccountname, userprincipalname,
       description AS ad_description, lastlogon AS ad_last_logon, accountlastmodified AS ad_last_modified,
       if(accountdisabled = 'Disabled', 'Disabled', 'Active') AS ad_account_status, ingest_date AS ad_ingest_date
FROM (
    SELECT 'extract' AS origin, * FROM directory_accounts
    UNION ALL BY NAME SELECT 'merged' AS origin, * FROM directory_upsert
    UNION ALL BY NAME SELECT 'update' AS origin, * FROM directory_updates
)
JOIN employee_numbers ON spelling = employeeid
WHERE employeeid NOT IN ('', '0.0')
