-- uses: standardize_contracts
SELECT emplid, begin_date, expire_date, count(*) AS copies
FROM standardize_contracts
WHERE emplid IS NOT NULL AND begin_date <= expire_date
GROUP BY ALL
