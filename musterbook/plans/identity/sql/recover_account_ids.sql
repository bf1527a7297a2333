-- uses: unlinked_accounts, sign_in_holders
SELECT sign_in, account_rows, count(emplid) AS candidates, if(candidates = 1, min(emplid), NULL) AS emplid
FROM (
    SELECT lower(trim(userprincipalname, ' ')) AS sign_in, count(*) AS account_rows FROM unlinked_accounts GROUP BY ALL
) LEFT JOIN (FROM sign_in_holders WHERE is_badge) USING (sign_in)
WHERE sign_in <> ''
GROUP BY sign_in, account_rows
