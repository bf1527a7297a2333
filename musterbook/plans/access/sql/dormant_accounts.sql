-- uses: standardize_contracts, standardize_directory
SELECT emplid, samaccountname, max(ad_last_logon) AS last_logon,
       (DATE '2024-06-15' - last_logon::DATE)::INTEGER AS idle_days,
       bool_or(empowhr_status = 'Active')::INTEGER AS has_active_contract
FROM standardize_directory JOIN standardize_contracts USING (emplid)
WHERE ad_account_status = 'Active'
GROUP BY emplid, samaccountname
HAVING coalesce(idle_days > 90, true)
