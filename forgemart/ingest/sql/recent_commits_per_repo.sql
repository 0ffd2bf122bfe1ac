SELECT repo_name,
       (row_number() OVER (PARTITION BY repo_name ORDER BY committed_at DESC NULLS LAST, sha))::INT
           AS recency,
       sha, author_name, message, committed_at
FROM raw_commits
QUALIFY recency <= 100
