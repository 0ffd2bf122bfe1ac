SELECT 'raw_repos' AS table_name, max(fetched_at) AS max_loaded_at FROM raw_repos
UNION ALL SELECT 'raw_commits', max(fetched_at) FROM raw_commits
UNION ALL SELECT 'raw_issues', max(fetched_at) FROM raw_issues
