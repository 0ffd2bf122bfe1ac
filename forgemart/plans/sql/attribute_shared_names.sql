-- uses: loaded_repos, loaded_commits, loaded_issues, loaded_runs, tracked_repos, tracked_repo_activity
WITH stored AS (
    SELECT 'commit' AS kind, sha AS record_key, repo_name FROM loaded_commits
    UNION ALL SELECT 'issue', id::VARCHAR, repo_name FROM loaded_issues
), first_sightings AS (
    SELECT kind, record_key, repo_name, id AS repo_id, tracked_repos.owner, batch_id
    FROM tracked_repo_activity
    JOIN loaded_runs USING (batch_id)
    JOIN tracked_repos USING (batch_id, repo_rank)
    QUALIFY row_number() OVER (PARTITION BY kind, record_key, repo_name ORDER BY batch_id, submit_order) = 1
)
SELECT 'raw_' || kind || 's' AS table_name, record_key, repo_name, repo_id, owner, batch_id
FROM stored LEFT JOIN first_sightings USING (kind, record_key, repo_name)
WHERE repo_name IN (SELECT name FROM loaded_repos GROUP BY name HAVING count(*) > 1)
