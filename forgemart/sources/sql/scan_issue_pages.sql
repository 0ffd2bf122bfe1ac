-- uses: issue_elements
SELECT * EXCLUDE (is_pull_request, reason) FROM issue_elements WHERE reason IS NULL
