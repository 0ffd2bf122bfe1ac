-- uses: rebuild_marts, quality_report
WITH upstream (model, models) AS (
    VALUES ('dim_repositories', ['stg_repos']),
           ('dim_dates', ['stg_commits', 'stg_issues']),
           ('fact_commits', ['stg_repos', 'stg_commits', 'stg_issues', 'dim_repositories']),
           ('fact_issues', ['stg_repos', 'stg_commits', 'stg_issues', 'dim_repositories'])
), rated AS (
    SELECT model, row_count AS n,
           (SELECT coalesce(sum(failures), 0) FROM quality_report WHERE model = built.model) AS found,
           EXISTS (FROM quality_report WHERE failures > 0 AND list_contains(models, model)) AS skipped
    FROM rebuild_marts AS built
    LEFT JOIN upstream USING (model)
)
SELECT model, CASE WHEN skipped THEN 'skipped' WHEN found > 0 THEN 'fail' ELSE 'pass' END AS status,
       if(skipped, NULL, n) AS row_count, if(skipped, NULL, found)::BIGINT AS failures
FROM rated
