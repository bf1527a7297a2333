-- uses: promote_contracts, employee_numbers, contract_dates
SELECT emplid, account_no, contract_status, begins.day AS begin_date, ends.day AS expire_date,
       description AS empowhr_description,
       if(contract_status = 'A' AND ends.day >= DATE '2024-06-15', 'Active', 'Inactive') AS empowhr_status,
       count(*) OVER (PARTITION BY emplid) AS empowhr_duplicate_count,
       (empowhr_duplicate_count > 1)::INTEGER AS is_duplicate_emplid
FROM promote_contracts c
LEFT JOIN employee_numbers n ON n.spelling = c.id
LEFT JOIN contract_dates begins ON begins.spelling = c.begin_date
LEFT JOIN contract_dates ends ON ends.spelling = c.expire_date
