SELECT repo_name, count(closed_at) AS closed_issues, count(*) - count(closed_at) AS open_issues
FROM raw_issues
LEFT JOIN raw_repos ON name = repo_name
GROUP BY ALL
ORDER BY closed_issues DESC, repo_name NULLS LAST
