WITH arrived (table_name, seq, loaded_at, has_null_key, state) AS (
    SELECT 'issue_records', seq, loaded_at, id IS NULL, state FROM issue_records
    UNION ALL SELECT 'repo_records', seq, loaded_at, id IS NULL, NULL FROM repo_records
    UNION ALL SELECT 'commit_records', seq, loaded_at, sha IS NULL, NULL FROM commit_records
)
SELECT table_name, timezone('UTC', loaded_at)::DATE AS load_day, count(*) AS delivered,
       count(DISTINCT seq) AS records, count(*) - count(DISTINCT seq) AS redelivered,
       count(DISTINCT seq) FILTER (has_null_key) AS null_keys,
       count(DISTINCT seq) FILTER (state NOT IN ('open', 'closed')) AS bad_states
FROM arrived
GROUP BY table_name, load_day
