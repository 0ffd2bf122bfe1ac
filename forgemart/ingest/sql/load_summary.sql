-- uses: loaded_runs, tracked_repos, tracked_commits, tracked_issues
SELECT fetch_runs.batch_id, if(loaded.batch_id IS NULL, 'rejected', 'loaded') AS status,
       (SELECT count(*) FROM tracked_repos WHERE batch_id = loaded.batch_id) AS repos,
       (SELECT count(*) FROM tracked_commits WHERE batch_id = loaded.batch_id) AS commits,
       (SELECT count(*) FROM tracked_issues WHERE batch_id = loaded.batch_id) AS issues
FROM fetch_runs
LEFT JOIN loaded_runs AS loaded ON loaded.batch_id = fetch_runs.batch_id
