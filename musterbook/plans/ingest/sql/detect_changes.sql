-- uses: route_files
SELECT source_folder, file_name, version_id, table_name, file_last_modified, loaded_modified,
       CASE WHEN row_number() OVER newest_first > 1 THEN 'SUPERSEDED'
            WHEN loaded_modified IS NULL THEN 'NEW'
            WHEN file_last_modified > loaded_modified THEN 'MODIFIED'
            ELSE 'SKIP' END AS action
FROM route_files
LEFT JOIN (
    SELECT source_folder, file_name, max(file_last_modified) AS loaded_modified
    FROM ingest_ledger WHERE status = 'success' GROUP BY ALL
) USING (source_folder, file_name)
WHERE listed_at = (SELECT max(listed_at) FROM folder_listings)
WINDOW newest_first AS (PARTITION BY source_folder, table_name ORDER BY file_last_modified DESC, file_name DESC)
