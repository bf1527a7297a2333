-- uses: consolidate_badges, employee_numbers
SELECT emplid, last_name, first_name, middle_name, employment_status, org_association_category,
       current_issuance_status, upn, mission_area,
       CASE WHEN current_issuance_status = 'TERMINATED' THEN 'Terminated'
            WHEN current_issuance_status = 'SUSPENDED' THEN 'Suspended'
            -- The issuance codes of a live badge.
            WHEN list_contains(['ACTIVE', 'ISSUANCE REQUEST PENDING', 'CARD PRINTING IN PROCESS', 'CARD DELIVERED',
                                'CREDENTIAL IN TRANSIT', 'PRINTING COMPLETE'], current_issuance_status) THEN 'Active'
            ELSE 'Unknown' END AS piv_status
FROM consolidate_badges
LEFT JOIN employee_numbers ON spelling = employee_id
