-- uses: stg_issues
SELECT lower(raw_repos.language) AS language,
       date_trunc('month', timezone('UTC', created_at))::DATE AS created_month,
       count(*) AS issues, count(closed_at) AS closed_issues, count(closed_at) / count(*) AS closure_rate,
       avg(days_to_close) AS avg_days, quantile_cont(days_to_close, 0.5) AS median_days,
       quantile_cont(days_to_close, 0.9) AS p90_days
FROM stg_issues
LEFT JOIN raw_repos ON name = repo_name
WHERE created_at IS NOT NULL
GROUP BY ALL
