-- uses: repo_name_audit
WITH matched AS (
    SELECT repo_name, commits, issues,
           (SELECT count(DISTINCT id) FROM repo_records WHERE name = repo_name) AS candidates,
           (SELECT id FROM repo_records WHERE name = repo_name AND id IS NOT NULL
            ORDER BY seq DESC LIMIT 1) AS repo_id
    FROM repo_name_audit
    WHERE problem = 'orphan'
)
SELECT matched.*, name AS stored_name FROM matched LEFT JOIN raw_repos ON id = repo_id
