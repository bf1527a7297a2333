-- uses: standardize_contracts, standardize_badges, account_versions
-- The full report for the report day and each of the next twelve weeks, and twice on the merged directory.
-- The status is read from the policy's grid: a row per kind of badge, a column per kind of account.
WITH editions AS (
    SELECT 'extract' AS origin, DATE '2024-06-15' + 7 * week::INTEGER AS report_day FROM range(13) weeks(week)
    UNION ALL VALUES ('merged', DATE '2024-06-15'), ('merged', DATE '2024-06-29')
), grid(badge, live, closed, unclear, absent) AS (
    VALUES ('Active', 'Active', 'Inactive Account', 'Needs Review', 'Needs Review'),
           ('Unknown', 'Active', 'Inactive Account', 'Needs Review', 'Needs Review'),
           ('Suspended', 'Needs Review', 'Inactive Account', 'Needs Review', 'Needs Review'),
           ('Terminated', 'Likely Inactive', 'Likely Inactive', 'Likely Inactive', 'Likely Inactive'),
           ('none', 'Needs Review', 'Inactive Account', 'Needs Review', 'Inactive')
), dated AS (
    SELECT * EXCLUDE (empowhr_status), unnest((SELECT list(editions) FROM editions), recursive := true)
    FROM standardize_contracts
), paired AS (
    SELECT *, coalesce(contract_status = 'A' AND expire_date >= report_day, false) AS is_running,
           CASE WHEN ad_account_status IS NULL THEN 'absent'
                WHEN ad_account_status = 'Active' THEN 'live'
                WHEN NOT regexp_matches(ad_description, 'LWOP|coming back') THEN 'closed'
                ELSE 'unclear' END AS account
    FROM dated LEFT JOIN standardize_badges USING (emplid) LEFT JOIN account_versions USING (emplid, origin)
)
SELECT paired.*, if(is_running, 'Active', 'Inactive') AS empowhr_status,
       if(is_running, MAP {'live': live, 'closed': closed, 'unclear': unclear, 'absent': absent}[account],
          'Needs Review') AS overall_status,
       -- The nine notes in their order, each null unless it fits.
       [if((badge, account) = ('none', 'live'), 'Active in AD, no PIV record', NULL),
        if((badge, account) = ('Suspended', 'live'), 'PIV suspended, AD active', NULL),
        NULL,
        if((badge, account) = ('none', 'absent'), 'No USAccess or AD record found', NULL),
        if(is_running, NULL, 'PoP expired - contract inactive'),
        if(contains(ad_description, 'LWOP'), 'LWOP noted in AD description', NULL),
        if(contains(ad_description, 'coming back'), 'Coming back noted in AD description', NULL),
        if(badge = 'Unknown', 'Unusual PIV issuance status', NULL),
        printf('Duplicate emplid in EmpowHR (%d records)', nullif(empowhr_duplicate_count, 1))] AS notes,
       coalesce(list_any_value(notes), '') AS review_notes,
       (badge = 'none')::INTEGER AS missing_usaccess, (account = 'absent')::INTEGER AS missing_ad,
       TIMESTAMP '2024-06-15 12:00:00' AS empowhr_ingest_date,
       if(badge = 'none', NULL, empowhr_ingest_date) AS usaccess_ingest_date
FROM paired JOIN grid ON badge = coalesce(piv_status, 'none')
