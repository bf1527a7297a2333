SELECT *, row_number() OVER (PARTITION BY source_folder, table_name ORDER BY run_id, ingested_at, file_name) AS load_no
FROM ingest_ledger
WHERE status = 'success' AND table_name IS NOT NULL
