WITH loaded AS (
    SELECT 'raw_commits' AS table_name, committed_at AS event_at, fetched_at FROM raw_commits
    UNION ALL SELECT 'raw_issues', created_at, fetched_at FROM raw_issues
), lags AS (
    SELECT table_name, date_trunc('month', timezone('UTC', fetched_at))::DATE AS load_month,
           floor((epoch_us(fetched_at) - epoch_us(event_at)) / 86400e6)::BIGINT AS days
    FROM loaded
    WHERE event_at IS NOT NULL AND fetched_at IS NOT NULL
)
SELECT table_name, load_month, count(*) AS new_rows,
       count(*) FILTER (days < 0) AS ahead_of_load, count(*) FILTER (days = 0) AS within_a_day,
       list_sort(list(days))[(count(*) * 50 + 99) // 100] AS p50_days,
       list_sort(list(days))[(count(*) * 99 + 99) // 100] AS p99_days,
       max(days) AS max_days
FROM lags
GROUP BY table_name, load_month
