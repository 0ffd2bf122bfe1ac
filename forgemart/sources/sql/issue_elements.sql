-- uses: landed_elements, landed_times
SELECT batch_id, owner, repo AS repo_name, page, pos, TRY_CAST(item ->> '$.id' AS BIGINT) AS id,
       item ->> '$.title' AS title, item ->> '$.state' AS state,
       created.instant AS created_at, closed.instant AS closed_at,
       coalesce(json_type(item, '$.pull_request'), 'NULL') <> 'NULL' AS is_pull_request,
       CASE WHEN id IS NULL OR json_type(item, '$.id') NOT LIKE '%BIGINT' THEN 'bad_key'
            WHEN list_count(json_type(item, ['$.title', '$.state', '$.created_at'])) < 3
            THEN 'missing_field'
            WHEN NOT list_has_all(['VARCHAR', 'NULL'], json_type(item, ['$.title', '$.state']))
              OR (json_type(item, '$.created_at') <> 'NULL' AND created.instant IS NULL)
              OR (json_type(item, '$.closed_at') <> 'NULL' AND closed.instant IS NULL)
            THEN 'bad_value' END AS reason
FROM landed_elements
LEFT JOIN landed_times AS created ON created.written = (item ->> '$.created_at')
LEFT JOIN landed_times AS closed ON closed.written = (item ->> '$.closed_at')
WHERE table_name = 'issue_pages'
