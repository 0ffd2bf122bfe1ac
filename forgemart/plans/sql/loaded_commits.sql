-- uses: insert_new_commits
-- with: commit_records = submitted_commits
SELECT * FROM insert_new_commits
