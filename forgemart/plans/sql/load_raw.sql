-- uses: loaded_repos, loaded_commits, loaded_issues
SELECT 'raw_repos' AS table_name, id::VARCHAR AS record_key, name AS repo_name, owner AS actor,
       description AS content, NULL::TIMESTAMPTZ AS event_at, stars, forks, NULL::VARCHAR AS state,
       NULL::TIMESTAMPTZ AS closed_at, fetched_at
FROM loaded_repos
UNION ALL
SELECT 'raw_commits', sha, repo_name, author_name, message, committed_at, NULL, NULL, NULL, NULL,
       fetched_at
FROM loaded_commits
UNION ALL
SELECT 'raw_issues', id, repo_name, NULL, title, created_at, NULL, NULL, state, closed_at, fetched_at
FROM loaded_issues
