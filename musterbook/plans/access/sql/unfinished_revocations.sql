-- uses: account_versions
SELECT emplid, review_id, decided_at AS revoked_at, count(*) AS active_accounts, max(ad_last_logon) AS last_logon,
       coalesce(last_logon > decided_at, false)::INTEGER AS used_since
FROM (
    FROM review_decisions JOIN employee_numbers ON spelling = employee_id
    WHERE decision IN ('keep', 'revoke')
    QUALIFY row_number() OVER (PARTITION BY emplid ORDER BY decided_at DESC, review_id DESC) = 1
) JOIN account_versions USING (emplid)
WHERE decision = 'revoke' AND origin = 'merged' AND ad_account_status = 'Active'
GROUP BY emplid, review_id, decided_at
