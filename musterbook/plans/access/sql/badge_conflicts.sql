-- uses: standardize_badges
SELECT emplid, count(*) AS badges, string_agg(DISTINCT piv_status, ',' ORDER BY piv_status) AS states,
       string_agg(DISTINCT mission_area, ',' ORDER BY mission_area) AS mission_areas,
       (count(DISTINCT mission_area) FILTER (piv_status = 'Active'))::INTEGER AS active_areas
FROM standardize_badges
WHERE emplid IS NOT NULL
GROUP BY emplid
HAVING count(DISTINCT piv_status) > 1 OR active_areas > 1
