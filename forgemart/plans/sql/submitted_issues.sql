-- uses: tracked_issues, loaded_runs
SELECT row_number() OVER (ORDER BY batch_id, repo_rank, page, pos) AS seq,
       id, repo_name, title, state, created_at, closed_at, fetched_at AS loaded_at
FROM tracked_issues
JOIN loaded_runs USING (batch_id)
