-- uses: tracked_commits, tracked_issues
SELECT batch_id, kind,
       row_number() OVER (PARTITION BY batch_id, kind ORDER BY repo_rank, page, pos) AS submit_order,
       repo_rank, owner, repo_name, page, pos, record_key
FROM (
    SELECT *, 'commit' AS kind, sha AS record_key FROM tracked_commits
    UNION ALL BY NAME
    SELECT *, 'issue' AS kind, id::VARCHAR AS record_key FROM tracked_issues
)
