-- uses: sign_in_holders
WITH RECURSIVE links AS (
    SELECT DISTINCT a.emplid AS here, b.emplid AS there FROM sign_in_holders a JOIN sign_in_holders b USING (sign_in)
), reach(emplid, other) AS (
    SELECT emplid, emplid FROM sign_in_holders
    UNION SELECT emplid, there FROM reach JOIN links ON here = other
)
SELECT emplid, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY emplid
