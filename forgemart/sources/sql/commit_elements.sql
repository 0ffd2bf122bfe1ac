-- uses: landed_elements, landed_times
SELECT batch_id, owner, repo AS repo_name, page, pos, item ->> '$.sha' AS sha,
       CASE WHEN json_type(item, '$.commit.author.name') IS NULL THEN 'unknown'
            ELSE item ->> '$.commit.author.name' END AS author_name,
       string_split(item ->> '$.commit.message', chr(10))[1] AS message,
       instant AS committed_at,
       CASE WHEN json_type(item, '$.sha') IS DISTINCT FROM 'VARCHAR' THEN 'bad_key'
            WHEN json_type(item, '$.commit.message') IS NULL THEN 'missing_field'
            WHEN json_type(item, '$.commit.message') <> 'VARCHAR'
              OR json_type(item, '$.commit.author') NOT IN ('OBJECT', 'NULL')
              OR json_type(item, '$.commit.author.name') NOT IN ('VARCHAR', 'NULL')
              OR (json_type(item, '$.commit.author.date') <> 'NULL' AND instant IS NULL)
            THEN 'bad_value' END AS reason
FROM landed_elements
LEFT JOIN landed_times ON written = (item ->> '$.commit.author.date')
WHERE table_name = 'commit_pages'
