-- uses: upsert_repos
SELECT (row_number() OVER (ORDER BY stars DESC NULLS FIRST, id))::INT AS ordinal,
       id AS repo_id, name AS repo_name, stars
FROM upsert_repos
QUALIFY ordinal <= 15
