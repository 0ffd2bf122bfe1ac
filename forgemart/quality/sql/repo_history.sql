WITH sightings AS (
    SELECT *, [name, owner, language, description] AS attributes,
           attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY id ORDER BY seq) AS is_new
    FROM (SELECT DISTINCT * FROM repo_records WHERE id IS NOT NULL)
), versions AS (
    SELECT id, version_no, name, owner, language, description,
           arg_min(loaded_at, seq) AS valid_from, count(*) AS sightings
    FROM (
        SELECT *, (sum(is_new::INT) OVER (PARTITION BY id ORDER BY seq))::INT AS version_no
        FROM sightings
    )
    GROUP BY ALL
)
SELECT id AS repo_id, version_no, name, owner, language, description, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       version_no = max(version_no) OVER (PARTITION BY id) AS is_current, sightings
FROM versions
