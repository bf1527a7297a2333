-- uses: account_versions, standardize_contracts, standardize_badges
SELECT * FROM (
    SELECT DISTINCT update_id, samaccountname, emplid, ad_last_modified AS changed_at,
           CASE WHEN NOT EXISTS (
                    FROM standardize_contracts c
                    WHERE c.emplid = u.emplid AND contract_status = 'A' AND expire_date >= ad_last_modified::DATE
                ) THEN 'no_active_contract'
                WHEN (SELECT bool_and(piv_status = 'Terminated') FROM standardize_badges b WHERE b.emplid = u.emplid)
                THEN 'badge_terminated' END AS reason
    FROM account_versions u
    WHERE origin = 'update' AND NOT is_deleted AND ad_account_status = 'Active'
      AND emplid IN (SELECT emplid FROM standardize_contracts)
)
WHERE reason IS NOT NULL
