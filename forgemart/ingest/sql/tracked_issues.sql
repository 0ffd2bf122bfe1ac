-- uses: tracked_pages, scan_issue_pages
SELECT scan_issue_pages.*, repo_rank
FROM scan_issue_pages
JOIN tracked_pages USING (batch_id, owner, repo_name, page)
WHERE table_name = 'issue_pages'
