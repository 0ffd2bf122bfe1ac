-- uses: tracked_pages, scan_commit_pages
SELECT scan_commit_pages.*, repo_rank
FROM scan_commit_pages
JOIN tracked_pages USING (batch_id, owner, repo_name, page)
WHERE table_name = 'commit_pages'
