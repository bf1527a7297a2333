-- uses: raw_badges
WITH codes AS (
    SELECT 'contracts' AS source, contract_status AS raw_code, 'Inactive' AS otherwise FROM contract_roster
    UNION ALL SELECT 'badges', current_issuance_status, 'Unknown' FROM raw_badges
    UNION ALL SELECT 'directory', accountdisabled, 'Active' FROM directory_accounts
), meanings(source, code, state) AS (
    VALUES ('contracts', 'A', 'Active'), ('directory', 'Disabled', 'Disabled'),
           ('badges', 'TERMINATED', 'Terminated'), ('badges', 'SUSPENDED', 'Suspended'),
           ('badges', 'ACTIVE', 'Active'), ('badges', 'ISSUANCE REQUEST PENDING', 'Active'),
           ('badges', 'CARD PRINTING IN PROCESS', 'Active'), ('badges', 'CARD DELIVERED', 'Active'),
           ('badges', 'CREDENTIAL IN TRANSIT', 'Active'), ('badges', 'PRINTING COMPLETE', 'Active')
)
SELECT c.source, raw_code, count(*) AS row_count, coalesce(r.state, otherwise) AS raw_state,
       coalesce(t.state, otherwise) AS trimmed_state
FROM codes c
LEFT JOIN meanings r ON r.source = c.source AND r.code = raw_code
LEFT JOIN meanings t ON t.source = c.source AND t.code = trim(raw_code, ' ')
GROUP BY ALL
