SELECT * REPLACE (50 AS num_repos, 1 AS max_commit_pages) FROM fetch_runs WHERE language = 'python'
