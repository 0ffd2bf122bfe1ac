SELECT id AS repo_id, name AS repo_name, fetched_at,
       CASE WHEN fetched_at >= TIMESTAMPTZ '2025-03-01 06:00:00+00' THEN 'pass'
            WHEN fetched_at >= TIMESTAMPTZ '2025-02-27 06:00:00+00' THEN 'warn'
            ELSE 'error' END AS status,
       (SELECT max(c.fetched_at) FROM raw_commits AS c WHERE c.repo_name = name) AS last_commit_load,
       (SELECT max(i.fetched_at) FROM raw_issues AS i WHERE i.repo_name = name) AS last_issue_load
FROM raw_repos
