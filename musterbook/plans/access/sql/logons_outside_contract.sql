-- uses: service_periods, account_versions
SELECT emplid, samaccountname, ad_last_logon AS logon_at,
       max(period_end) FILTER (period_end < ad_last_logon::DATE) AS previous_end,
       min(period_start) FILTER (period_start > ad_last_logon::DATE) AS next_start
FROM account_versions JOIN service_periods USING (emplid)
WHERE origin <> 'merged' AND ad_last_logon IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(ad_last_logon::DATE BETWEEN period_start AND period_end)
