-- uses: unambiguous_marts
-- with: raw_repos = upsert_repos, raw_commits = insert_new_commits, raw_issues = upsert_issues
SELECT * FROM unambiguous_marts
