-- uses: standardize_badges, standardize_directory
SELECT DISTINCT emplid, nullif(lower(trim(upn, ' ')), '') AS sign_in, is_badge
FROM (
    SELECT emplid, upn, true AS is_badge FROM standardize_badges
    UNION ALL SELECT emplid, userprincipalname, false FROM standardize_directory
)
WHERE emplid IS NOT NULL
