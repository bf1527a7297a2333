-- All badge rows as text. DuckDB prints a double without an exponent between 1e-4 and 1e15.
SELECT * EXCLUDE (id_type) REPLACE (
    CASE WHEN id_type <> 'DOUBLE' THEN employee_id
         WHEN isfinite(employee_id::DOUBLE) THEN regexp_replace(employee_id, '\.0$', '') END AS employee_id
)
FROM (
    SELECT *, 'NORTH' AS mission_area, typeof(employee_id) AS id_type FROM badges_north
    UNION ALL BY NAME SELECT *, 'SOUTH' AS mission_area, typeof(employee_id) AS id_type FROM badges_south
    UNION ALL BY NAME SELECT *, 'EAST' AS mission_area, typeof(employee_id) AS id_type FROM badges_east
    UNION ALL BY NAME SELECT *, 'WEST' AS mission_area, typeof(employee_id) AS id_type FROM badges_west
)
