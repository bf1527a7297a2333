-- uses: successful_loads
SELECT l.run_id, source_folder, l.file_name, table_name, l.row_count, l.file_last_modified,
       max(e.file_last_modified) AS newest_before, if(l.file_last_modified = newest_before, 'repeat', 'older') AS kind
FROM successful_loads l JOIN successful_loads e USING (source_folder, table_name)
WHERE e.load_no < l.load_no
GROUP BY l.run_id, source_folder, l.file_name, table_name, l.row_count, l.file_last_modified
HAVING l.file_last_modified <= newest_before
