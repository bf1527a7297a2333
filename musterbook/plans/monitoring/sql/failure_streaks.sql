SELECT source_folder, file_name, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS failures,
       arg_max(status, run_id) AS last_status, recovered_run_id
FROM (
    SELECT *, (
        SELECT min(s.run_id) FROM ingest_ledger s
        WHERE s.source_folder = f.source_folder AND s.file_name = f.file_name
          AND s.status = 'success' AND s.run_id > f.run_id
    ) AS recovered_run_id
    FROM ingest_ledger f WHERE status <> 'success'
)
GROUP BY ALL
