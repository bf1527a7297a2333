-- uses: successful_loads, raw_badges
SELECT table_name, source_folder, coalesce(stored, 0) AS stored_rows, logged_rows,
       CASE WHEN logged_rows IS NULL THEN 'unlogged'
            WHEN logged_rows = stored_rows THEN 'match' ELSE 'mismatch' END AS verdict
FROM (
    SELECT 'contract_roster' AS table_name, source_folder, count(*) AS stored FROM contract_roster GROUP BY ALL
    UNION ALL SELECT 'badges_' || lower(mission_area), source_folder, count(*) FROM raw_badges GROUP BY ALL
) FULL JOIN (
    SELECT table_name, source_folder, arg_max(row_count, load_no) AS logged_rows
    FROM successful_loads
    WHERE table_name IN ('contract_roster', 'badges_north', 'badges_south', 'badges_east', 'badges_west')
    GROUP BY ALL
) USING (table_name, source_folder)
