-- uses: successful_loads
SELECT source_folder, table_name, max(file_last_modified) AS data_modified, max(ingested_at) AS last_loaded_at,
       (DATE '2024-06-15' - data_modified::DATE)::INTEGER AS age_days,
       CASE WHEN age_days IS NULL THEN 'never' WHEN age_days > 14 THEN 'stale' ELSE 'fresh' END AS freshness
FROM (
    SELECT DISTINCT source_folder,
           unnest(['contract_roster', 'badges_north', 'badges_south', 'badges_east', 'badges_west']) AS table_name
    FROM ingest_ledger
) LEFT JOIN successful_loads USING (source_folder, table_name)
GROUP BY source_folder, table_name
