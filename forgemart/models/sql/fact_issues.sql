-- uses: stg_issues
SELECT issue_id, repo_name, raw_repos.id AS repo_id, stg_issues.* EXCLUDE (issue_id, repo_name, title),
       timezone('UTC', created_at)::DATE AS date_day, strftime(date_day, '%Y%m%d')::INT AS date_key
FROM stg_issues
LEFT JOIN raw_repos ON name = repo_name
