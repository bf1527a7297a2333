-- uses: account_versions
SELECT * EXCLUDE (origin, update_id, is_deleted) FROM account_versions WHERE origin = 'extract'
