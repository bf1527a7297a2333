-- uses: report_editions
SELECT origin, report_day, emplid, last_name, first_name, account_no, org_association_category, mission_area,
       empowhr_description, begin_date, expire_date, ad_last_logon, ad_last_modified, empowhr_status, piv_status,
       ad_account_status, overall_status, review_notes, contract_status, current_issuance_status, ad_description,
       upn, samaccountname, missing_usaccess, missing_ad, is_duplicate_emplid, empowhr_duplicate_count,
       empowhr_ingest_date, usaccess_ingest_date, ad_ingest_date
FROM report_editions
