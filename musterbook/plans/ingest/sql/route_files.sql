SELECT listed_at, source_folder, file_name, version_id, file_last_modified,
       CASE WHEN contains(lower(file_name), 'north applicant status export') THEN 'badges_north'
            WHEN contains(lower(file_name), 'south applicant status export') THEN 'badges_south'
            WHEN contains(lower(file_name), 'east applicant status export') THEN 'badges_east'
            WHEN contains(lower(file_name), 'west applicant status export') THEN 'badges_west'
            WHEN contains(lower(file_name), 'contract roster') THEN 'contract_roster' END AS table_name,
       CASE WHEN regexp_matches(lower(file_name), '\.xlsx?$') THEN 'workbook' ELSE 'csv' END AS file_format,
       (lower(file_name) LIKE '%.xls')::INTEGER AS header_row
FROM folder_listings
WHERE table_name IS NOT NULL
