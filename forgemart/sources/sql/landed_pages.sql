-- Every landed page once, with its array of items; null if the body is null or malformed.
WITH pages AS (
    SELECT 'commit_pages' AS table_name, batch_id, owner, repo, page, body FROM commit_pages
    UNION SELECT 'issue_pages', batch_id, owner, repo, page, body FROM issue_pages
    UNION SELECT 'repo_pages', batch_id, NULL, NULL, page, body FROM repo_pages
), contents AS (
    SELECT *,
           TRY_CAST(body AS JSON) AS document,
           CASE WHEN table_name <> 'repo_pages' THEN document
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
                WHEN coalesce(json_type(document, '$.items'), 'NULL') = 'NULL' THEN '[]'::JSON
                ELSE document -> '$.items' END AS content,
           CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END AS items
    FROM pages
)
SELECT table_name, batch_id, owner, repo, page, items, len(items)::INT AS elements,
       body IS NOT NULL AND items IS NULL AS malformed
FROM contents
