-- uses: ordered_updates
SELECT date_trunc('hour', accountlastmodified) AS hour_start, count(*) AS updates,
       count(DISTINCT samaccountname) AS accounts, count(*) FILTER (accountdisabled = 'Disabled') AS disabled_updates,
       count(*) FILTER (is_deleted) AS deletions,
       count(*) FILTER (ingest_date > accountlastmodified + INTERVAL 1 HOUR) AS late_updates
FROM ordered_updates
GROUP BY ALL
