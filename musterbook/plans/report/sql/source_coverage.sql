-- uses: standardize_contracts, standardize_badges, standardize_directory
SELECT (c IS NOT NULL)::INTEGER AS in_contracts, (b IS NOT NULL)::INTEGER AS in_badges,
       (a IS NOT NULL)::INTEGER AS in_directory, count(*) AS people, coalesce(sum(c), 0)::BIGINT AS contract_rows,
       coalesce(sum(b), 0)::BIGINT AS badge_rows, coalesce(sum(a), 0)::BIGINT AS account_rows
FROM (SELECT emplid, count(*) AS c FROM standardize_contracts GROUP BY emplid)
FULL JOIN (SELECT emplid, count(*) AS b FROM standardize_badges GROUP BY emplid) USING (emplid)
FULL JOIN (SELECT emplid, count(*) AS a FROM standardize_directory GROUP BY emplid) USING (emplid)
WHERE emplid IS NOT NULL
GROUP BY ALL
