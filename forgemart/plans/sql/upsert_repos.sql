SELECT id, first(name ORDER BY step) AS name, first(owner ORDER BY step) AS owner,
       last(stars ORDER BY step) AS stars, last(forks ORDER BY step) AS forks,
       first(language ORDER BY step) AS language, first(description ORDER BY step) AS description,
       first(url ORDER BY step) AS url, last(fetched_at ORDER BY step) AS fetched_at
FROM (SELECT []::BIGINT[] AS step, * FROM raw_repos UNION ALL SELECT * REPLACE ([seq] AS seq) FROM repo_records)
WHERE id IS NOT NULL
GROUP BY id
