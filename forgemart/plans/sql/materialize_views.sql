SELECT 'stg_repos' AS model, name AS repo_name, count(*) AS row_count FROM raw_repos GROUP BY name
UNION ALL SELECT 'stg_commits', repo_name, count(*) FROM raw_commits GROUP BY repo_name
UNION ALL SELECT 'stg_issues', repo_name, count(*) FROM raw_issues GROUP BY repo_name
