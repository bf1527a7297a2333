-- uses: person_status
SELECT overall_status, row_number() OVER (PARTITION BY overall_status ORDER BY draw, emplid)::INTEGER AS pick_no,
       emplid, draw
FROM (SELECT *, sha256('2024-06-15:' || emplid) AS draw FROM person_status)
QUALIFY pick_no <= 25
