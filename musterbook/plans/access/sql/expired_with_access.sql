-- uses: person_status
SELECT emplid, last_expire_date, (DATE '2024-06-15' - last_expire_date)::INTEGER AS days_overdue, active_badges,
       active_accounts, last_logon, coalesce(last_logon::DATE > last_expire_date, false)::INTEGER AS used_after_expiry
FROM person_status
WHERE last_expire_date < DATE '2024-06-15' AND active_badges + active_accounts > 0
