WITH events AS (
    SELECT repo_name, created_at AS happened_at, true AS opens FROM raw_issues
    UNION ALL
    SELECT repo_name, greatest(created_at, closed_at), false
    FROM raw_issues WHERE created_at IS NOT NULL AND closed_at IS NOT NULL
), days AS (
    SELECT repo_name, timezone('UTC', happened_at)::DATE AS date_day,
           count(*) FILTER (opens) AS opened, count(*) FILTER (NOT opens) AS closed
    FROM events
    WHERE repo_name IS NOT NULL AND happened_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(opened - closed) OVER (PARTITION BY repo_name ORDER BY date_day))::BIGINT AS backlog
FROM days
