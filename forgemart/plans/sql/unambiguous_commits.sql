SELECT * FROM raw_commits WHERE (SELECT count(*) FROM raw_repos WHERE name = repo_name) < 2
