SELECT id, first(repo_name ORDER BY step) AS repo_name, first(title ORDER BY step) AS title,
       last(state ORDER BY step) AS state, first(created_at ORDER BY step) AS created_at,
       last(closed_at ORDER BY step) AS closed_at, first(fetched_at ORDER BY step) AS fetched_at
FROM (SELECT []::BIGINT[] AS step, * FROM raw_issues UNION ALL SELECT * REPLACE ([seq] AS seq) FROM issue_records)
WHERE id IS NOT NULL
GROUP BY id
