-- uses: successful_loads
SELECT run_id, source_folder, file_name, table_name, row_count, usual_rows,
       if(row_count < usual_rows / 2, 'drop', 'jump') AS swing
FROM (
    SELECT *, median(row_count::DOUBLE) OVER (
        PARTITION BY source_folder, table_name ORDER BY load_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    ) AS usual_rows
    FROM successful_loads
)
WHERE load_no > 3 AND (row_count < usual_rows / 2 OR row_count > usual_rows * 2)
