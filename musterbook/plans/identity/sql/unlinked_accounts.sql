-- uses: employee_numbers
SELECT directory_accounts.*
FROM directory_accounts LEFT JOIN employee_numbers ON spelling = employeeid
WHERE emplid IS NULL OR employeeid = '0.0'
