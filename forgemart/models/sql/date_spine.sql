SELECT DISTINCT timezone('UTC', happened_at)::DATE AS date_day
FROM (SELECT committed_at AS happened_at FROM raw_commits UNION ALL SELECT created_at FROM raw_issues)
