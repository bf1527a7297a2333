-- uses: person_status, review_findings, employee_numbers
WITH outcomes AS (
    SELECT emplid, decision FROM review_decisions JOIN employee_numbers ON spelling = employee_id
    WHERE decision IN ('keep', 'revoke') AND emplid IN (SELECT emplid FROM person_status)
    QUALIFY row_number() OVER (PARTITION BY emplid ORDER BY decided_at DESC, review_id DESC) = 1
), carried AS (
    SELECT emplid, 'status' AS kind, overall_status AS label FROM person_status
    UNION SELECT emplid, 'note', rule_no::VARCHAR FROM review_findings WHERE emplid IS NOT NULL
)
SELECT kind, label, people, reviewed, revoked, revoked / nullif(reviewed, 0) AS revoked_share,
       revoked / nullif((SELECT count(*) FROM outcomes WHERE decision = 'revoke'), 0) AS caught_share
FROM (
    SELECT kind, label, count(*) AS people, count(decision) AS reviewed, count(*) FILTER (decision = 'revoke') AS revoked
    FROM carried LEFT JOIN outcomes USING (emplid) GROUP BY ALL
)
