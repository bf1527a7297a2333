-- uses: master_status
SELECT grouping(mission_area, org_association_category, overall_status)::INTEGER AS total_level,
       mission_area, org_association_category, overall_status, count(*) AS report_rows,
       count(*) FILTER (review_notes <> '') AS noted_rows, count(DISTINCT emplid) AS people
FROM master_status
GROUP BY CUBE (mission_area, org_association_category, overall_status)
HAVING count(*) > 0
