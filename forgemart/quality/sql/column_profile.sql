WITH cells AS (
    SELECT 'raw_repos' AS table_name, * FROM (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_repos) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL SELECT 'raw_commits', * FROM (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_commits) ON COLUMNS(*) INTO NAME column_name VALUE v)
    UNION ALL SELECT 'raw_issues', * FROM (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_issues) ON COLUMNS(*) INTO NAME column_name VALUE v)
), declared AS (
    SELECT 'raw_repos' AS table_name, (SELECT count(*) FROM raw_repos) AS row_count, *
    FROM (DESCRIBE raw_repos)
    UNION ALL SELECT 'raw_commits', (SELECT count(*) FROM raw_commits), * FROM (DESCRIBE raw_commits)
    UNION ALL SELECT 'raw_issues', (SELECT count(*) FROM raw_issues), * FROM (DESCRIBE raw_issues)
)
SELECT table_name, column_name, row_count, row_count - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (v = ''), NULL) AS empty_count,
       if(column_type = 'VARCHAR', min(length(v)), NULL)::INT AS min_length,
       if(column_type = 'VARCHAR', max(length(v)), NULL)::INT AS max_length
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type, row_count
