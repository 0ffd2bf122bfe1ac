WITH names AS (
    SELECT repo_name, count(*) FILTER (is_commit) AS commits, count(*) FILTER (NOT is_commit) AS issues,
           (SELECT count(*) FROM raw_repos WHERE name = repo_name) AS matches
    FROM (SELECT repo_name, true AS is_commit FROM raw_commits
          UNION ALL SELECT repo_name, false FROM raw_issues)
    GROUP BY repo_name
)
SELECT repo_name, if(matches = 0, 'orphan', 'shared') AS problem, matches, commits, issues,
       if(matches = 0, 0, (commits + issues) * (matches - 1)) AS extra_fact_rows
FROM names
WHERE matches <> 1
