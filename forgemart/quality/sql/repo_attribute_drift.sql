WITH latest AS (
    SELECT * FROM repo_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), pairs AS (
    SELECT id AS repo_id, unnest(['name', 'owner', 'language', 'description', 'url']) AS column_name,
           unnest([s.name, s.owner, s.language, s.description, s.url]) AS stored_value,
           unnest([l.name, l.owner, l.language, l.description, l.url]) AS latest_value,
           loaded_at AS seen_at
    FROM raw_repos AS s
    JOIN latest AS l USING (id)
)
SELECT * FROM pairs WHERE stored_value IS DISTINCT FROM latest_value
