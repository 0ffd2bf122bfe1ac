-- uses: tracked_repos, page_cutoff
SELECT table_name, kept.batch_id, repo_rank, kept.owner, repo AS repo_name, page
FROM page_cutoff AS kept
JOIN tracked_repos AS tracked
  ON tracked.batch_id = kept.batch_id AND tracked.owner = kept.owner AND tracked.name = kept.repo
