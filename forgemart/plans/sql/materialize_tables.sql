-- uses: fact_commits, fact_issues
SELECT owner, year(date_day)::INT AS year, count(*) FILTER (is_commit) AS commits,
       count(*) FILTER (NOT is_commit) AS issues
FROM (SELECT repo_id, date_day, true AS is_commit FROM fact_commits
      UNION ALL SELECT repo_id, date_day, false FROM fact_issues)
LEFT JOIN raw_repos ON id = repo_id
GROUP BY ALL
