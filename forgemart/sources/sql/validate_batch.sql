-- uses: landed_pages, repo_elements, commit_elements, issue_elements
SELECT table_name, batch_id, owner, repo, page, NULL::INT AS pos, 'bad_body' AS reason
FROM landed_pages WHERE malformed
UNION ALL
SELECT 'repo_pages', batch_id, NULL, NULL, page, pos, reason
FROM repo_elements WHERE reason IS NOT NULL
UNION ALL
SELECT 'commit_pages', batch_id, owner, repo_name, page, pos, reason
FROM commit_elements WHERE reason IS NOT NULL
UNION ALL
SELECT 'issue_pages', batch_id, owner, repo_name, page, pos, reason
FROM issue_elements WHERE reason IS NOT NULL
