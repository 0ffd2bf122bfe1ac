-- uses: build_warehouse
-- with: raw_repos = upsert_repos, raw_commits = insert_new_commits, raw_issues = upsert_issues
SELECT model AS subject, status, row_count, failures FROM build_warehouse
UNION ALL
SELECT 'raw_repos', 'merged', (SELECT count(*) FROM raw_repos), count(DISTINCT seq)
FROM repo_records WHERE id IS NULL
UNION ALL
SELECT 'raw_commits', 'merged', (SELECT count(*) FROM raw_commits), count(DISTINCT seq)
FROM commit_records WHERE sha IS NULL
UNION ALL
SELECT 'raw_issues', 'merged', (SELECT count(*) FROM raw_issues), count(DISTINCT seq)
FROM issue_records WHERE id IS NULL
