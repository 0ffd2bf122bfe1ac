SELECT 'repo_records' AS table_name, 'id' AS column_name, seq, loaded_at
FROM repo_records WHERE id IS NULL
UNION ALL SELECT 'repo_records', 'name', seq, loaded_at FROM repo_records WHERE name IS NULL
UNION ALL SELECT 'commit_records', 'sha', seq, loaded_at FROM commit_records WHERE sha IS NULL
UNION ALL SELECT 'commit_records', 'repo_name', seq, loaded_at FROM commit_records WHERE repo_name IS NULL
UNION ALL SELECT 'issue_records', 'id', seq, loaded_at FROM issue_records WHERE id IS NULL
UNION ALL SELECT 'issue_records', 'repo_name', seq, loaded_at FROM issue_records WHERE repo_name IS NULL
