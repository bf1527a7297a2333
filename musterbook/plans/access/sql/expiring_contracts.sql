-- uses: person_status
SELECT emplid, max(expire_date) AS ends_on, (ends_on - DATE '2024-06-15')::INTEGER AS days_left, active_badges,
       active_accounts
FROM standardize_contracts JOIN person_status USING (emplid)
WHERE empowhr_status = 'Active'
GROUP BY emplid, active_badges, active_accounts
HAVING ends_on <= DATE '2024-07-15'
