WITH days AS (
    SELECT repo_name, timezone('UTC', committed_at)::DATE AS date_day, count(*) AS num_commits
    FROM raw_commits
    WHERE repo_name IS NOT NULL AND committed_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(num_commits) OVER (history RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS commits_7d,
       (sum(num_commits) OVER (history RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS commits_28d,
       (date_day - lag(date_day) OVER history - 1)::INT AS idle_days
FROM days
WINDOW history AS (PARTITION BY repo_name ORDER BY date_day)
