-- uses: promote_contracts
-- Every spelling of a contract date in use, and the day that it stands for.
SELECT spelling,
       coalesce(try_strptime(regexp_extract(spelling, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1), '%Y-%m-%d'),
                try_strptime(regexp_extract(spelling, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y'))::DATE AS day
FROM (SELECT begin_date AS spelling FROM promote_contracts UNION SELECT expire_date FROM promote_contracts)
