-- uses: route_files
SELECT source_folder, file_name, listed_at, version_id, table_name, file_last_modified,
       max(file_last_modified) OVER (
           PARTITION BY source_folder, file_name ORDER BY listed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_modified,
       if(previous_modified IS NULL, 'NEW', 'MODIFIED') AS action
FROM route_files
QUALIFY coalesce(file_last_modified > previous_modified, true)
