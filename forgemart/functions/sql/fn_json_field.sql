-- uses: repo_elements
SELECT batch_id, page, pos, owner AS owner_login FROM repo_elements
