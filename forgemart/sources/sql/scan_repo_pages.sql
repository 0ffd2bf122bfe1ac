-- uses: repo_elements
SELECT * EXCLUDE (reason) FROM repo_elements WHERE reason IS NULL
