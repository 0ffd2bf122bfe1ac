SELECT timezone('UTC', committed_at)::DATE AS date_day, count(*) AS num_commits
FROM raw_commits
LEFT JOIN raw_repos ON name = repo_name
GROUP BY ALL
ORDER BY date_day NULLS LAST
