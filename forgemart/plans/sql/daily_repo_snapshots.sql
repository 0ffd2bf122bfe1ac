WITH versions AS (
    SELECT *, timezone('UTC', loaded_at)::DATE AS load_day FROM (
        SELECT 'repo' AS kind, id::VARCHAR AS key, name AS repo_name, stars, forks, seq, loaded_at
        FROM (FROM raw_repos UNION ALL BY NAME FROM repo_records)
        UNION ALL BY NAME
        SELECT 'commit' AS kind, sha AS key, repo_name, seq, loaded_at
        FROM (FROM raw_commits UNION ALL BY NAME FROM commit_records)
        UNION ALL BY NAME
        SELECT 'issue' AS kind, id::VARCHAR AS key, repo_name, closed_at, seq, loaded_at
        FROM (FROM raw_issues UNION ALL BY NAME FROM issue_records))
), merged AS (
    SELECT snapshot_day, kind, key, first(repo_name ORDER BY seq NULLS FIRST) AS repo_name,
           last(stars ORDER BY seq NULLS FIRST) AS stars, last(forks ORDER BY seq NULLS FIRST) AS forks,
           last(closed_at ORDER BY seq NULLS FIRST) AS closed_at
    FROM (SELECT DISTINCT load_day AS snapshot_day FROM versions WHERE load_day IS NOT NULL), versions
    WHERE key IS NOT NULL AND (load_day IS NULL OR load_day <= snapshot_day)
    GROUP BY snapshot_day, kind, key
)
SELECT snapshot_day, try_cast(key AS BIGINT) AS repo_id, repo_name, stars, forks,
       count(repo_name) FILTER (kind = 'commit') OVER named AS commits,
       count(repo_name) FILTER (kind = 'issue' AND closed_at IS NOT NULL) OVER named AS closed_issues,
       count(repo_name) FILTER (kind = 'issue' AND closed_at IS NULL) OVER named AS open_issues
FROM merged
WINDOW named AS (PARTITION BY snapshot_day, repo_name)
QUALIFY kind = 'repo'
