-- uses: upsert_issues
SELECT repo_name, count(closed_at) AS closed_issues, count(*) - count(closed_at) AS open_issues
FROM upsert_issues
GROUP BY ALL
