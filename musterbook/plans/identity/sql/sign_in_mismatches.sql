-- uses: sign_in_holders
WITH accounts AS (FROM sign_in_holders WHERE NOT is_badge)
SELECT b.emplid, b.sign_in, count(o.emplid) AS owner_count, min(o.emplid) AS owner_emplid
FROM sign_in_holders b LEFT JOIN accounts o ON o.sign_in = b.sign_in
WHERE b.is_badge AND b.sign_in IS NOT NULL AND b.emplid IN (SELECT emplid FROM accounts)
GROUP BY ALL
HAVING count(*) FILTER (o.emplid = b.emplid) = 0
