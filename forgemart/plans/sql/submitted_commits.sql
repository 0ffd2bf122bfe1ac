-- uses: tracked_commits, loaded_runs
SELECT row_number() OVER (ORDER BY batch_id, repo_rank, page, pos) AS seq,
       sha, repo_name, author_name, message, committed_at, fetched_at AS loaded_at
FROM tracked_commits
JOIN loaded_runs USING (batch_id)
