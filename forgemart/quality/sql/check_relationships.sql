-- uses: date_spine
WITH children (table_name, seq, name, date_day) AS (
    SELECT 'commit_records', seq, repo_name, timezone('UTC', committed_at)::DATE FROM commit_records
    UNION ALL
    SELECT 'issue_records', seq, repo_name, timezone('UTC', created_at)::DATE FROM issue_records
)
SELECT table_name, 'repo_name' AS column_name, seq, name AS checked_value
FROM children ANTI JOIN raw_repos USING (name) WHERE name IS NOT NULL
UNION ALL
SELECT table_name, 'date_key', seq, strftime(date_day, '%Y%m%d')::INT::VARCHAR
FROM children ANTI JOIN date_spine USING (date_day) WHERE date_day IS NOT NULL
