-- uses: ordered_updates
WITH starts AS (
    SELECT *, count(*) OVER (PARTITION BY samaccountname) AS steps,
           to_json([employeeid, accountdisabled, description, is_deleted::VARCHAR])::VARCHAR AS state
    FROM ordered_updates
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY samaccountname ORDER BY step)
)
SELECT samaccountname, row_number() OVER versions::INTEGER AS version_no, employeeid, accountdisabled, description,
       is_deleted, accountlastmodified AS valid_from, lead(accountlastmodified) OVER versions AS valid_to,
       coalesce(lead(step) OVER versions, steps + 1) - step AS updates
FROM starts
WINDOW versions AS (PARTITION BY samaccountname ORDER BY step)
