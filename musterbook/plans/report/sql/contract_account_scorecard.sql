-- uses: person_status
SELECT *, exposed_people / people AS exposed_share, rank() OVER (ORDER BY exposed_people DESC) AS exposure_rank
FROM (
    SELECT account_no, count(*) AS contracts, count(DISTINCT emplid) AS people,
           count(DISTINCT emplid)
               FILTER (active_contracts = 0 AND active_badges + active_accounts > 0) AS exposed_people
    FROM standardize_contracts JOIN person_status USING (emplid)
    WHERE account_no IS NOT NULL
    GROUP BY account_no
)
