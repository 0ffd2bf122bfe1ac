-- uses: landed_elements
WITH typed AS (
    SELECT *,
           json_type(item, ['$.name', '$.owner.login', '$.language', '$.description', '$.html_url'])
               AS texts,
           json_type(item, ['$.stargazers_count', '$.forks_count']) AS counts,
           TRY_CAST(item ->> '$.id' AS BIGINT) AS id,
           TRY_CAST(item ->> '$.stargazers_count' AS INT) AS stars,
           TRY_CAST(item ->> '$.forks_count' AS INT) AS forks
    FROM landed_elements
    WHERE table_name = 'repo_pages'
)
SELECT batch_id, page, pos, id, item ->> '$.name' AS name, item ->> '$.owner.login' AS owner,
       stars, forks, item ->> '$.language' AS language, item ->> '$.description' AS description,
       item ->> '$.html_url' AS url,
       CASE WHEN id IS NULL OR json_type(item, '$.id') NOT LIKE '%BIGINT' THEN 'bad_key'
            WHEN list_count(texts || counts) < 7 THEN 'missing_field'
            WHEN NOT list_has_all(['VARCHAR', 'NULL'], texts)
              OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], counts)
              OR (counts[1] <> 'NULL' AND stars IS NULL)
              OR (counts[2] <> 'NULL' AND forks IS NULL) THEN 'bad_value' END AS reason
FROM typed
