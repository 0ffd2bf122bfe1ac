-- uses: rebuild_marts
-- with: raw_commits = unambiguous_commits, raw_issues = unambiguous_issues
SELECT model AS table_name, row_count, key_count FROM rebuild_marts WHERE materialization = 'table'
