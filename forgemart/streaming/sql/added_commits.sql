-- uses: insert_new_commits
SELECT * FROM insert_new_commits ANTI JOIN raw_commits USING (sha)
