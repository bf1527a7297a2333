-- uses: contract_terms
SELECT emplid, t.begin_date, t.expire_date, t.copies, (sum(o.copies) - t.copies)::BIGINT AS other_overlaps
FROM contract_terms t JOIN contract_terms o USING (emplid)
WHERE o.begin_date <= t.expire_date AND t.begin_date <= o.expire_date
GROUP BY emplid, t.begin_date, t.expire_date, t.copies
HAVING sum(o.copies) > 1
