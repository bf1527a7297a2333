-- uses: raw_badges
SELECT trim(COLUMNS(*), ' '), TIMESTAMP '2024-06-15 12:00:00' AS ingest_date
FROM (
    SELECT employee_id, last_name, first_name, middle_name, employment_status, org_association_category,
           current_issuance_status, upn, duty_zip, card_type, source_folder, mission_area
    FROM raw_badges
)
WHERE coalesce(employee_id, last_name, first_name, middle_name, employment_status, org_association_category,
               current_issuance_status, upn, duty_zip, card_type) IS NOT NULL
