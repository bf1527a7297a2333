SELECT source_folder, file_name, count(*) AS attempts, count(*) FILTER (status = 'success') AS successes,
       max(file_last_modified) FILTER (status = 'success') AS loaded_modified, max(run_id) AS last_run_id,
       arg_max(status, run_id) AS last_status, arg_max(ingested_at, run_id) AS last_ingested_at
FROM ingest_ledger
GROUP BY ALL
