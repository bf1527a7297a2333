-- uses: employee_numbers
-- The whole state of an account is rebuilt at midnight and at each of its changes during the day.
WITH changes AS (
    SELECT samaccountname, accountlastmodified FROM directory_accounts
    UNION SELECT samaccountname, accountlastmodified FROM directory_updates
), moments AS (
    SELECT samaccountname, since,
           lead(since, 1, TIMESTAMP '2024-06-23') OVER (PARTITION BY samaccountname ORDER BY since) AS until
    FROM (SELECT DISTINCT samaccountname, greatest(accountlastmodified, TIMESTAMP '2024-06-22') AS since FROM changes)
    WHERE since < TIMESTAMP '2024-06-23'
), extracted AS (
    SELECT m.*, employeeid, accountdisabled, accountlastmodified
    FROM moments m JOIN directory_accounts a ON a.samaccountname IS NOT DISTINCT FROM m.samaccountname
    WHERE accountlastmodified IS NULL OR accountlastmodified <= since
), applied AS (
    FROM (
        SELECT m.*, employeeid, accountdisabled, accountlastmodified, is_deleted
        FROM moments m JOIN directory_updates u ON u.samaccountname = m.samaccountname AND accountlastmodified <= since
        QUALIFY row_number() OVER (PARTITION BY m.samaccountname, since ORDER BY accountlastmodified DESC, update_id DESC) = 1
    ) w
    WHERE NOT EXISTS (
        FROM extracted e
        WHERE e.samaccountname = w.samaccountname AND e.since = w.since AND e.accountlastmodified >= w.accountlastmodified
    )
), enabled AS (
    SELECT DISTINCT samaccountname, emplid, since, until
    FROM (
        SELECT * FROM extracted ANTI JOIN applied USING (samaccountname, since)
        UNION ALL BY NAME SELECT * FROM applied WHERE NOT is_deleted
    ) LEFT JOIN employee_numbers ON spelling = nullif(employeeid, '0.0')
    WHERE accountdisabled IS DISTINCT FROM 'Disabled'
)
SELECT samaccountname, emplid, min(since) AS enabled_from, max(until) AS enabled_until,
       (sum(epoch_us(until) - epoch_us(since)) // 1000000)::BIGINT AS enabled_seconds
FROM enabled GROUP BY ALL
