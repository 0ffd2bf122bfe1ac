-- uses: ranked_repos
SELECT batch_id, repo_rank, id, name, owner, stars FROM ranked_repos WHERE reason IS NULL
