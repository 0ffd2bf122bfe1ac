SELECT id AS repo_id, name AS repo_name,
       * EXCLUDE (id, name, fetched_at) REPLACE (ifnull(description, 'No description') AS description),
       timezone('UTC', fetched_at)::DATE AS fetched_date
FROM raw_repos
