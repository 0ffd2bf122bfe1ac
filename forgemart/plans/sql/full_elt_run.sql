-- uses: load_summary, build_warehouse, newest_loads
-- with: raw_repos = loaded_repos, raw_commits = loaded_commits, raw_issues = loaded_issues
SELECT 'build' AS stage, model AS subject, status, row_count AS amount FROM build_warehouse
UNION ALL
SELECT 'load', unnest(['raw_repos', 'raw_commits', 'raw_issues']), 'done',
       unnest([coalesce(sum(repos), 0), coalesce(sum(commits), 0), coalesce(sum(issues), 0)])::BIGINT
FROM load_summary
UNION ALL
SELECT 'freshness', table_name,
       CASE WHEN skipped THEN 'skipped' WHEN age <= 86400 THEN 'pass'
            WHEN age <= 3 * 86400 THEN 'warn' ELSE 'error' END,
       if(skipped, NULL, floor(age))::BIGINT
FROM (
    SELECT *, (epoch_us(TIMESTAMP '2025-03-30 06:00:00') - epoch_us(max_loaded_at)) / 1e6 AS age,
           EXISTS (FROM build_warehouse WHERE status = 'fail') AS skipped
    FROM newest_loads
)
