-- uses: checked_rows
SELECT table_name, source_folder, problem, count(*) AS bad_rows
FROM (SELECT *, unnest(problems) AS problem FROM checked_rows)
GROUP BY ALL
