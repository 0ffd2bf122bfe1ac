SELECT repo_name, count(*) AS open_issues, count(*) FILTER (age < 30) AS under_30d,
       count(*) FILTER (age >= 30 AND age < 365) AS from_30d_to_365d,
       count(*) FILTER (age >= 365) AS from_365d,
       first(id ORDER BY created_at, id) AS oldest_issue_id, max(age) AS oldest_age_days
FROM (
    SELECT *, (epoch_us(TIMESTAMP '2025-03-02 06:00:00') - epoch_us(created_at)) / 86400e6 AS age
    FROM raw_issues
)
WHERE age >= 0 AND (closed_at IS NULL OR closed_at > TIMESTAMPTZ '2025-03-02 06:00:00+00')
GROUP BY repo_name
