-- uses: stg_repos
SELECT repo_id, description FROM stg_repos
