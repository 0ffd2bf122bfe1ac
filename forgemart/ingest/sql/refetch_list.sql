-- uses: tracked_repos, landed_pages, page_cutoff
WITH requests AS (
    SELECT DISTINCT batch_id, owner, name AS repo,
           unnest(['commit', 'issue']) AS kind, unnest(['commit_pages', 'issue_pages']) AS table_name,
           unnest([max_commit_pages, 1]) AS page_limit, unnest([100, 50]) AS page_size
    FROM tracked_repos
    JOIN fetch_runs USING (batch_id)
    WHERE owner IS NOT NULL AND name IS NOT NULL
), progress AS (
    SELECT requests.*, (count(elements) + 1)::INT AS page, arg_max(elements, kept.page) AS last_size
    FROM requests
    LEFT JOIN page_cutoff AS kept USING (table_name, batch_id, owner, repo)
    WHERE page_limit >= 1
    GROUP BY ALL
)
SELECT batch_id, owner, repo AS repo_name, kind,
       CASE WHEN page > page_limit THEN if(last_size >= page_size, 'capped', NULL)
            WHEN malformed IS NULL THEN 'missing'
            WHEN malformed THEN 'malformed'
            WHEN elements IS NULL THEN 'failed' END AS reason,
       page AS next_page
FROM progress
LEFT JOIN landed_pages USING (table_name, batch_id, owner, repo, page)
WHERE reason IS NOT NULL
