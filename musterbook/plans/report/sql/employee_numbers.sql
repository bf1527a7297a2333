-- uses: promote_contracts, consolidate_badges
-- Every spelling of an id in use, and the number that it stands for.
SELECT spelling,
       TRY_CAST(regexp_extract(spelling, '^[[:space:]]*([+-]?[0-9]+)(\.[0-9]*)?[[:space:]]*$', 1) AS INTEGER) AS emplid
FROM (
    SELECT id AS spelling FROM promote_contracts
    UNION SELECT employee_id FROM consolidate_badges
    UNION SELECT employeeid FROM directory_accounts
    UNION SELECT employeeid FROM directory_updates
    UNION SELECT employee_id FROM review_decisions
)
