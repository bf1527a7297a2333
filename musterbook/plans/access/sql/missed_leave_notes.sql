-- uses: master_status
SELECT emplid, samaccountname, ad_description,
       if(contains(lower(ad_description), 'lwop'), 'lwop', 'coming back') AS keyword, count(*) AS report_rows
FROM master_status
WHERE overall_status = 'Inactive Account' AND regexp_matches(lower(ad_description), 'lwop|coming[ \t\r\n\x{a0}]+back')
GROUP BY ALL
