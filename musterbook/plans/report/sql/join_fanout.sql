-- uses: person_status
SELECT emplid, contracts, badges, accounts, count(*) AS report_rows, count(*) - contracts AS extra_rows
FROM person_status JOIN master_status USING (emplid)
WHERE badges > 1 OR accounts > 1
GROUP BY emplid, contracts, badges, accounts
