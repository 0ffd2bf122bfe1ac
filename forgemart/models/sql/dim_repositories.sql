-- uses: stg_repos
SELECT DISTINCT * EXCLUDE (forks, fetched_date) FROM stg_repos
