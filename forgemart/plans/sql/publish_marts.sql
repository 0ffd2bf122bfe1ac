-- uses: unambiguous_marts, merged_unambiguous_marts, rebuild_marts, build_warehouse
WITH keys AS (
    SELECT 'raw_repos' AS table_name, id::VARCHAR AS key, true AS is_stored, fetched_at FROM raw_repos
    UNION ALL SELECT 'raw_commits', sha, true, fetched_at FROM raw_commits
    UNION ALL SELECT 'raw_issues', id::VARCHAR, true, fetched_at FROM raw_issues
    UNION ALL SELECT 'raw_repos', id::VARCHAR, false, NULL FROM repo_records
    UNION ALL SELECT 'raw_commits', sha, false, NULL FROM commit_records
    UNION ALL SELECT 'raw_issues', id::VARCHAR, false, NULL FROM issue_records
), steps (step) AS (VALUES (1), (2), (3), (4)),
raw_rows AS (
    SELECT step, table_name, key,
           bool_or(fetched_at = TIMESTAMPTZ '2025-03-30 06:00:00+00') OR NOT bool_or(is_stored)
           OR (table_name = 'raw_repos' AND NOT bool_and(is_stored)) AS is_stamped
    FROM steps, keys WHERE key IS NOT NULL AND (is_stored OR step > 2)
    GROUP BY step, table_name, key
)
SELECT step, table_name, count(key) AS row_count, count(key) AS key_count,
       count(key) FILTER (is_stamped) AS stamped
FROM (FROM steps, (VALUES ('raw_repos'), ('raw_commits'), ('raw_issues')) names (table_name))
LEFT JOIN raw_rows USING (step, table_name)
GROUP BY step, table_name
UNION ALL SELECT 4, *, NULL FROM merged_unambiguous_marts
UNION ALL
SELECT step, table_name, if(step > 1 AND status = 'pass', rebuilt.row_count, earlier.row_count),
       if(step > 1 AND status = 'pass', rebuilt.key_count, earlier.key_count), NULL
FROM steps, unambiguous_marts AS earlier
JOIN rebuild_marts AS rebuilt ON model = table_name
JOIN build_warehouse USING (model)
WHERE step < 4
