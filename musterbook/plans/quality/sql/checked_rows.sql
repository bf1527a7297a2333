-- uses: raw_badges, employee_numbers, contract_dates
WITH checked AS (
    SELECT 'contract_roster' AS table_name, source_folder, trim(id, ' ') AS id,
           [if(begins.day IS NULL, 'begin_invalid', NULL), if(ends.day IS NULL, 'expire_invalid', NULL),
            if(begins.day > ends.day, 'dates_reversed', NULL)] AS date_problems
    FROM contract_roster
    LEFT JOIN contract_dates begins ON begins.spelling = trim(begin_date, ' ')
    LEFT JOIN contract_dates ends ON ends.spelling = trim(expire_date, ' ')
    WHERE coalesce(id, account_no, contract_status, begin_date, expire_date, justify, description) IS NOT NULL
    UNION ALL SELECT 'badges_' || lower(mission_area), source_folder, trim(employee_id, ' '), [] FROM raw_badges
    WHERE length(coalesce(*COLUMNS(* EXCLUDE (source_folder, mission_area)))) >= 0
    UNION ALL SELECT 'directory_accounts', NULL, nullif(employeeid, '0.0'), [] FROM directory_accounts
)
SELECT table_name, source_folder, list_distinct(list_append(date_problems,
    CASE WHEN coalesce(id, '') = '' THEN 'id_missing' WHEN emplid IS NULL THEN 'id_invalid' END)) AS problems
FROM checked LEFT JOIN employee_numbers ON spelling = id
