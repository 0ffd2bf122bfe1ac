-- uses: commit_elements
SELECT batch_id, owner, repo_name AS repo, page, pos, message AS first_line FROM commit_elements
