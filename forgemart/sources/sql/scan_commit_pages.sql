-- uses: commit_elements
SELECT * EXCLUDE (reason) FROM commit_elements WHERE reason IS NULL
