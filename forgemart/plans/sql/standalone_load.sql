-- uses: met_faults, tracked_repos, tracked_repo_activity
-- with: fetch_runs = standalone_runs
WITH stops AS (
    SELECT batch_id, min([repo_rank, (table_name = 'issue_pages')::INT]) AS stop
    FROM met_faults GROUP BY batch_id
), saved AS (
    SELECT batch_id, kind, row_number() OVER (PARTITION BY kind, key ORDER BY batch_id) = 1 AS is_new
    FROM (
        SELECT batch_id, 'repo' AS kind, id::VARCHAR AS key, [0, 0] AS unit FROM tracked_repos
        UNION ALL
        SELECT batch_id, kind, record_key, [repo_rank, (kind = 'issue')::INT] FROM tracked_repo_activity
    )
    LEFT JOIN stops USING (batch_id)
    WHERE stop IS NULL OR unit < stop
)
SELECT batch_id, if(stop IS NULL, 'done', 'stopped') AS status, stop[1] AS stopped_rank,
       count(*) FILTER (kind = 'repo') AS repos, count(*) FILTER (kind = 'commit') AS commits,
       count(*) FILTER (kind = 'issue') AS issues, count(*) FILTER (is_new) AS inserted
FROM fetch_runs
LEFT JOIN stops USING (batch_id)
LEFT JOIN saved USING (batch_id)
GROUP BY ALL
