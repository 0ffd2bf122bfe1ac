-- uses: loaded_runs, tracked_commits
SELECT batch_id, repo_rank, page, pos, sha, repo_name, author_name, message, committed_at, fetched_at
FROM tracked_commits
JOIN loaded_runs USING (batch_id)
