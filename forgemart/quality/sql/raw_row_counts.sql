WITH stored (kind) AS (
    SELECT 'repo' FROM raw_repos
    UNION ALL SELECT 'commit' FROM raw_commits
    UNION ALL SELECT 'issue' FROM raw_issues
)
SELECT count(*) FILTER (kind = 'repo') AS repos, count(*) FILTER (kind = 'commit') AS commits,
       count(*) FILTER (kind = 'issue') AS issues
FROM stored
