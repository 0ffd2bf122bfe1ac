SELECT sha, repo_name, author_name, message[:200] AS message_preview,
       length(message)::INT AS message_length, committed_at
FROM raw_commits
