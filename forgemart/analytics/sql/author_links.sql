-- uses: named_commits
SELECT repo_name, author_name, count(*) AS made FROM named_commits WHERE repo_name IS NOT NULL GROUP BY ALL
