-- uses: stg_repos, stg_commits, stg_issues, dim_repositories, dim_dates, fact_commits, fact_issues
WITH tested (model, column_name) AS (
    VALUES ('stg_repos', 'repo_id'), ('stg_commits', 'sha'), ('stg_issues', 'issue_id'),
           ('dim_repositories', 'repo_id'), ('fact_commits', 'sha'), ('fact_issues', 'issue_id')
), keys (model, value, n) AS (
    SELECT 'stg_repos', repo_id::VARCHAR, count(*) FROM stg_repos GROUP BY repo_id
    UNION ALL SELECT 'stg_commits', sha, count(*) FROM stg_commits GROUP BY sha
    UNION ALL SELECT 'stg_issues', issue_id, count(*) FROM stg_issues GROUP BY issue_id
    UNION ALL SELECT 'dim_repositories', repo_id, count(*) FROM dim_repositories GROUP BY repo_id
    UNION ALL SELECT 'fact_commits', sha, count(*) FROM fact_commits GROUP BY sha
    UNION ALL SELECT 'fact_issues', issue_id, count(*) FROM fact_issues GROUP BY issue_id
), results (model, column_name, check_name, failures) AS (
    SELECT model, column_name, 'unique', count(value) FILTER (n > 1)
    FROM tested LEFT JOIN keys USING (model) GROUP BY model, column_name
    UNION ALL
    SELECT model, column_name, 'not_null', coalesce(max(n) FILTER (value IS NULL), 0)
    FROM tested LEFT JOIN keys USING (model) GROUP BY model, column_name
    UNION ALL
    SELECT 'stg_issues', 'state', 'accepted_values', count(DISTINCT state)
    FROM stg_issues WHERE state NOT IN ('open', 'closed')
    UNION ALL
    SELECT 'fact_commits', 'repo_id', 'relationships', count(repo_id)
    FROM fact_commits ANTI JOIN dim_repositories USING (repo_id)
    UNION ALL
    SELECT 'fact_commits', 'date_key', 'relationships', count(date_key)
    FROM fact_commits ANTI JOIN dim_dates USING (date_key)
    UNION ALL
    SELECT 'fact_issues', 'repo_id', 'relationships', count(repo_id)
    FROM fact_issues ANTI JOIN dim_repositories USING (repo_id)
    UNION ALL
    SELECT 'fact_issues', 'date_key', 'relationships', count(date_key)
    FROM fact_issues ANTI JOIN dim_dates USING (date_key)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
