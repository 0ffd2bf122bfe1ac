WITH rated AS (
    SELECT 'raw_commits' AS table_name, sha AS record_key, repo_name,
           committed_at IS NULL AS no_event_time, committed_at > fetched_at AS event_after_fetch
    FROM raw_commits
    UNION ALL BY NAME
    SELECT 'raw_issues' AS table_name, id::VARCHAR AS record_key, repo_name,
           created_at IS NULL AS no_event_time, created_at > fetched_at AS event_after_fetch,
           state = 'closed' AND closed_at IS NULL AS closed_without_time,
           state = 'open' AND closed_at IS NOT NULL AS open_with_time,
           closed_at < created_at AS closed_before_created
    FROM raw_issues
)
SELECT table_name, record_key, rule_name, repo_name
FROM (
    UNPIVOT rated ON COLUMNS(* EXCLUDE (table_name, record_key, repo_name))
    INTO NAME rule_name VALUE is_broken
)
WHERE is_broken
