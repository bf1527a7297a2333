-- uses: contract_terms
-- A period starts on a first day whose eve no contract of the person covers.
WITH starts AS (
    SELECT DISTINCT emplid, begin_date AS period_start FROM contract_terms t
    WHERE NOT EXISTS (
        FROM contract_terms o WHERE o.emplid = t.emplid AND t.begin_date - 1 BETWEEN o.begin_date AND o.expire_date
    )
), periods AS (
    SELECT t.emplid, period_start, max(expire_date) AS period_end, sum(copies)::BIGINT AS contracts
    FROM contract_terms t ASOF JOIN starts s ON t.emplid = s.emplid AND t.begin_date >= s.period_start
    GROUP BY ALL
)
SELECT *, (period_start - lag(period_end) OVER (PARTITION BY emplid ORDER BY period_start) - 1)::INTEGER AS gap_days
FROM periods
