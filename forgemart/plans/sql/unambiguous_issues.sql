SELECT * FROM raw_issues
WHERE (SELECT count(*) FROM raw_repos WHERE name = repo_name) < 2
  AND (state IS NULL OR state IN ('open', 'closed'))
