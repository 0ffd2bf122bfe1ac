SELECT * FROM raw_issues
