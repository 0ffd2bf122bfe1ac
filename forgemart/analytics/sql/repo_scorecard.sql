-- uses: stg_repos, stg_issues
SELECT repo_id, repo_name, stars, coalesce(made, 0) AS commits, coalesce(people, 0) AS authors,
       last_commit_at, coalesce(closed, 0) AS closed_issues, coalesce(issues - closed, 0) AS open_issues,
       closed / issues AS closure_rate, median_days_to_close
FROM stg_repos
LEFT JOIN (
    SELECT repo_name, count(*) AS made, count(DISTINCT author_name) AS people,
           max(committed_at) AS last_commit_at
    FROM raw_commits GROUP BY ALL
) USING (repo_name)
LEFT JOIN (
    SELECT repo_name, count(*) AS issues, count(closed_at) AS closed,
           median(days_to_close) AS median_days_to_close
    FROM stg_issues GROUP BY ALL
) USING (repo_name)
