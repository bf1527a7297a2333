-- uses: ordered_updates
SELECT u.update_id, samaccountname, u.accountlastmodified AS enabled_at, p.accountlastmodified AS last_disabled_at
FROM ordered_updates u JOIN ordered_updates p USING (samaccountname)
WHERE u.step = p.step + 1 AND NOT u.is_deleted AND NOT p.is_deleted
  AND p.accountdisabled = 'Disabled' AND u.accountdisabled IS DISTINCT FROM 'Disabled'
