SELECT *, row_number() OVER (PARTITION BY samaccountname ORDER BY accountlastmodified, update_id) AS step
FROM (SELECT DISTINCT * FROM directory_updates)
