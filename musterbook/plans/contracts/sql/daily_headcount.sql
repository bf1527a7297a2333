-- uses: service_periods
SELECT calendar_day, count(emplid) AS people, count(*) FILTER (period_start = calendar_day) AS joiners,
       count(*) FILTER (period_end = calendar_day) AS leavers
FROM (SELECT DATE '2024-01-01' + n::INTEGER AS calendar_day FROM range(366) days(n))
LEFT JOIN service_periods ON calendar_day BETWEEN period_start AND period_end
GROUP BY ALL
