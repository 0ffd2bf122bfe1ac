WITH tested (table_name, column_name, checked_value) AS (
    SELECT 'repo_records', 'id', id::VARCHAR FROM repo_records
    UNION ALL SELECT 'commit_records', 'sha', sha FROM commit_records
    UNION ALL SELECT 'issue_records', 'id', id::VARCHAR FROM issue_records
    UNION ALL SELECT 'raw_repos', 'name', name FROM raw_repos
)
SELECT *, count(checked_value) AS n_records FROM tested GROUP BY ALL HAVING n_records > 1
