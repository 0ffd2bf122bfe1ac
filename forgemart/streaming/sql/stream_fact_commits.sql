-- uses: fact_commits
-- with: raw_commits = added_commits
SELECT * FROM fact_commits
