WITH facts AS (
    SELECT lower(language) AS language, year(timezone('UTC', happened_at))::INT AS year,
           month(timezone('UTC', happened_at))::INT AS month, is_commit, closed_at
    FROM (SELECT repo_name, created_at AS happened_at, false AS is_commit, closed_at FROM raw_issues
          UNION ALL SELECT repo_name, committed_at, true, NULL FROM raw_commits)
    LEFT JOIN raw_repos ON name = repo_name
)
SELECT CASE grouping(language, year, month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'language' ELSE 'total' END AS grain,
       language, year, month, count(*) FILTER (is_commit) AS commits,
       count(*) FILTER (NOT is_commit) AS issues, count(closed_at) AS closed_issues
FROM facts
GROUP BY ROLLUP (language, year, month)
HAVING count(*) > 0
