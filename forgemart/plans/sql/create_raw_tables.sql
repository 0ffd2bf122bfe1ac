SELECT (SELECT count(DISTINCT id) FROM repo_records) AS repos,
       (SELECT count(DISTINCT sha) FROM commit_records) AS commits,
       (SELECT count(DISTINCT id) FROM issue_records) AS issues
