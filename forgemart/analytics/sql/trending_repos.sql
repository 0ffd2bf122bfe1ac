SELECT (row_number() OVER (ORDER BY stars DESC NULLS FIRST, id))::INT AS ordinal,
       name AS repo_name, stars
FROM raw_repos
QUALIFY ordinal <= 15
