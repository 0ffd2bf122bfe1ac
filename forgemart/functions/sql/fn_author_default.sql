-- uses: commit_elements
SELECT batch_id, owner, repo_name AS repo, page, pos, author_name FROM commit_elements
