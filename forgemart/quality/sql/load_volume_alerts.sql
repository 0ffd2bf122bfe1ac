WITH loaded (table_name, load_day) AS (
    SELECT 'raw_commits', timezone('UTC', fetched_at)::DATE FROM raw_commits
    UNION ALL SELECT 'raw_issues', timezone('UTC', fetched_at)::DATE FROM raw_issues
), calendar AS (
    SELECT table_name,
           unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
    FROM loaded GROUP BY table_name
), volumes AS (
    SELECT table_name, load_day, count(loaded.load_day) AS new_rows
    FROM calendar LEFT JOIN loaded USING (table_name, load_day) GROUP BY ALL
), rated AS (
    SELECT *, if(count(*) OVER week = 7, median(new_rows) OVER week, NULL)::BIGINT AS baseline
    FROM volumes
    WINDOW week AS (PARTITION BY table_name ORDER BY load_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN new_rows < baseline / 2 THEN 'low'
               WHEN new_rows > baseline * 2 THEN 'high' ELSE 'normal' END AS status
FROM rated
