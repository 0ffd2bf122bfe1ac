SELECT sha, repo_name, author_name, raw_repos.id AS repo_id, committed_at,
       timezone('UTC', committed_at)::DATE AS date_day, strftime(date_day, '%Y%m%d')::INT AS date_key,
       length(message)::INT AS message_length
FROM raw_commits
LEFT JOIN raw_repos ON name = repo_name
