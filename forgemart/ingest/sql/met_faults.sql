-- uses: ranked_repos, reached_search_pages, tracked_pages, validate_batch
-- The faults that runs meet, with rank 0 for those of the search.
SELECT batch_id, 0 AS repo_rank, 'repo_pages' AS table_name FROM ranked_repos WHERE reason IS NOT NULL
UNION ALL
SELECT batch_id, 0, 'repo_pages' FROM reached_search_pages WHERE malformed AND found < num_repos
UNION ALL
SELECT batch_id, repo_rank, table_name
FROM tracked_pages
JOIN (SELECT *, repo AS repo_name FROM validate_batch)
USING (table_name, batch_id, owner, repo_name, page)
