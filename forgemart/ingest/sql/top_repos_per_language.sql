SELECT lower(repos.language) AS language,
       (row_number() OVER (PARTITION BY lower(repos.language) ORDER BY stars DESC NULLS LAST, id))::INT
           AS repo_rank,
       id AS repo_id, name AS repo_name, owner, stars
FROM raw_repos AS repos
WHERE repos.language IS NOT NULL
QUALIFY repo_rank <= 10
