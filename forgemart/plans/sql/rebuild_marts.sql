-- uses: stg_repos, stg_commits, stg_issues, dim_repositories, dim_dates, fact_commits, fact_issues
SELECT 'fact_commits' AS model, 'table' AS materialization, count(*) AS row_count,
       count(DISTINCT sha) AS key_count, count(*) - count(repo_id) AS no_repo,
       count(*) - count(date_key) AS no_date
FROM fact_commits
UNION ALL
SELECT 'fact_issues', 'table', count(*), count(DISTINCT issue_id), count(*) - count(repo_id),
       count(*) - count(date_key)
FROM fact_issues
UNION ALL SELECT 'stg_repos', 'view', count(*), count(DISTINCT repo_id), NULL, NULL FROM stg_repos
UNION ALL SELECT 'stg_commits', 'view', count(*), count(DISTINCT sha), NULL, NULL FROM stg_commits
UNION ALL SELECT 'stg_issues', 'view', count(*), count(DISTINCT issue_id), NULL, NULL FROM stg_issues
UNION ALL SELECT 'dim_dates', 'table', count(*), count(DISTINCT date_key), NULL, NULL FROM dim_dates
UNION ALL
SELECT 'dim_repositories', 'table', count(*), count(DISTINCT repo_id), NULL, NULL FROM dim_repositories
