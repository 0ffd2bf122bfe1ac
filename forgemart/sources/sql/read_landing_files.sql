WITH landed AS (
    SELECT 'commit_pages' AS table_name, batch_id, owner, repo, page, body FROM commit_pages
    UNION ALL SELECT 'issue_pages', batch_id, owner, repo, page, body FROM issue_pages
    UNION ALL SELECT 'repo_pages', batch_id, NULL, NULL, page, body FROM repo_pages
)
SELECT table_name, batch_id, sum(copies)::BIGINT AS landed, count(*) AS pages,
       count(*) - count(body) AS failed_pages, coalesce(sum(length(body)), 0)::BIGINT AS body_chars
FROM (SELECT *, count(*) AS copies FROM landed GROUP BY ALL)
GROUP BY ALL
