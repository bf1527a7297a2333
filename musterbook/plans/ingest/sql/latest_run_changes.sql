-- uses: route_files
SELECT source_folder, file_name, table_name,
       CASE WHEN recently IS NULL THEN 'NEW'
            WHEN file_last_modified > recently THEN 'MODIFIED' ELSE 'SKIP' END AS action,
       coalesce(action <> 'SKIP' AND ever >= file_last_modified, false)::INTEGER AS is_needless
FROM route_files
LEFT JOIN (
    SELECT source_folder, file_name, max(file_last_modified) AS ever,
           max(file_last_modified) FILTER (run_id = (SELECT max(run_id) FROM ingest_ledger)) AS recently
    FROM ingest_ledger WHERE status = 'success' GROUP BY source_folder, file_name
) USING (source_folder, file_name)
WHERE listed_at = (SELECT max(listed_at) FROM folder_listings)
