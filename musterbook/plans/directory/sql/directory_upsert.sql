-- uses: ordered_updates
WITH applied AS (
    FROM (FROM ordered_updates QUALIFY step = max(step) OVER (PARTITION BY samaccountname)) u
    WHERE NOT EXISTS (
        FROM directory_accounts a
        WHERE a.samaccountname = u.samaccountname AND a.accountlastmodified >= u.accountlastmodified
    )
)
SELECT * FROM directory_accounts ANTI JOIN applied USING (samaccountname)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, is_deleted, step) FROM applied WHERE NOT is_deleted
