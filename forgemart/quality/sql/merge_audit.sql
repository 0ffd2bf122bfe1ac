WITH steps (table_name, key, seq, loaded_at, watched) AS (
    SELECT 'raw_repos', id::VARCHAR, seq, loaded_at, json_array(stars, forks) FROM repo_records
    UNION SELECT 'raw_repos', id, NULL, NULL, json_array(stars, forks) FROM raw_repos
    UNION SELECT 'raw_commits', sha, seq, loaded_at, json_array() FROM commit_records
    UNION SELECT 'raw_commits', sha, NULL, NULL, json_array() FROM raw_commits
    UNION SELECT 'raw_issues', id, seq, loaded_at, json_array(state, closed_at) FROM issue_records
    UNION SELECT 'raw_issues', id, NULL, NULL, json_array(state, closed_at) FROM raw_issues
), replayed AS (
    SELECT *, lag(watched) OVER (PARTITION BY table_name, key ORDER BY seq NULLS FIRST) AS previous
    FROM steps
)
SELECT table_name, timezone('UTC', loaded_at)::DATE AS load_day, count(*) AS submitted,
       count(key) FILTER (previous IS NULL) AS inserted,
       count(key) FILTER (previous <> watched) AS updated,
       count(key) FILTER (previous = watched) AS unchanged,
       count(*) - count(key) AS rejected
FROM replayed
WHERE seq IS NOT NULL
GROUP BY ALL
