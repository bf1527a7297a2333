SELECT trim(COLUMNS(*), ' '), TIMESTAMP '2024-06-15 12:00:00' AS ingest_date
FROM (SELECT id, account_no, contract_status, begin_date, expire_date, justify, description FROM contract_roster)
WHERE coalesce(id, account_no, contract_status, begin_date, expire_date, justify, description) IS NOT NULL
