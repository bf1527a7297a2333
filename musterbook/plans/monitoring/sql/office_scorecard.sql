-- uses: person_status, checked_rows, feed_freshness, bronze_ledger_audit, failure_streaks
WITH staff AS (
    SELECT DISTINCT source_folder, emplid, overall_status
    FROM contract_roster JOIN employee_numbers ON spelling = trim(id, ' ') JOIN person_status USING (emplid)
)
SELECT source_folder, count(overall_status) AS people,
       count(*) FILTER (overall_status = 'Active') AS active_people,
       count(*) FILTER (overall_status = 'Likely Inactive') AS likely_inactive_people,
       count(*) FILTER (overall_status = 'Inactive Account') AS inactive_account_people,
       count(*) FILTER (overall_status = 'Inactive') AS inactive_people,
       count(*) FILTER (overall_status = 'Needs Review') AS needs_review_people,
       count(problems) AS checked_rows, count(*) FILTER (len(problems) > 0) AS rejected_rows,
       count(*) FILTER (freshness = 'fresh') AS fresh_feeds, count(*) FILTER (freshness = 'stale') AS stale_feeds,
       count(*) FILTER (verdict <> 'match') AS unreconciled_feeds, count(first_run_id) AS open_failures
FROM (
    SELECT * FROM staff
    UNION ALL BY NAME SELECT source_folder, problems FROM checked_rows WHERE table_name <> 'directory_accounts'
    UNION ALL BY NAME SELECT source_folder, freshness FROM feed_freshness
    UNION ALL BY NAME SELECT source_folder, verdict FROM bronze_ledger_audit
    UNION ALL BY NAME SELECT source_folder, first_run_id FROM failure_streaks WHERE recovered_run_id IS NULL
)
GROUP BY source_folder
