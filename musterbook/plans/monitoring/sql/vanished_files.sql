-- uses: route_files
SELECT f.source_folder, f.file_name, f.listed_at AS last_listed_at, missing_at, f.table_name,
       count(n.file_name) AS files_left
FROM (
    SELECT *, (SELECT min(l.listed_at) FROM folder_listings l WHERE l.listed_at > r.listed_at) AS missing_at
    FROM route_files r
) f
LEFT JOIN route_files n
    ON n.listed_at = missing_at AND n.source_folder = f.source_folder AND n.table_name = f.table_name
WHERE missing_at IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (n.file_name = f.file_name) = 0
