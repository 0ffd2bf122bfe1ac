SELECT * FROM raw_commits
WHERE author_name NOT IN ('', 'unknown') AND NOT ends_with(author_name, '[bot]')
