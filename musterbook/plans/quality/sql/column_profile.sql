WITH cells AS (
    SELECT 'contract_roster' AS table_name, * FROM contract_roster UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'badges_north', * FROM badges_north UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'badges_east', * FROM badges_east UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'badges_south', *
    FROM (SELECT * EXCLUDE (employee_id) FROM badges_south) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'badges_west', *
    FROM (SELECT * EXCLUDE (employee_id, duty_zip) FROM badges_west) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'directory_accounts', *
    FROM (SELECT * EXCLUDE (lastlogon, accountlastmodified, ingest_date) FROM directory_accounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
       count(*) FILTER ((cell LIKE ' %' OR cell LIKE '% ') AND NOT regexp_full_match(cell, ' *')) AS padded_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY ALL
