SELECT repo_name,
       (row_number() OVER (PARTITION BY repo_name ORDER BY created_at DESC NULLS LAST, id))::INT
           AS recency,
       id, title, state, created_at, closed_at
FROM raw_issues
QUALIFY recency <= 50
