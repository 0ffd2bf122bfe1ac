-- uses: upsert_repos
-- with: repo_records = submitted_repos
SELECT * FROM upsert_repos
