-- uses: person_status
SELECT area, emplid, review_notes,
       row_number() OVER (PARTITION BY area ORDER BY last_logon DESC NULLS LAST, emplid, review_notes) AS queue_no,
       report_rows, last_logon
FROM (
    SELECT coalesce(mission_area, 'UNASSIGNED') AS area, emplid, review_notes, count(*) AS report_rows,
           max(ad_last_logon) AS last_logon
    FROM master_status
    WHERE emplid IN (SELECT emplid FROM person_status WHERE overall_status = 'Needs Review')
    GROUP BY ALL
)
