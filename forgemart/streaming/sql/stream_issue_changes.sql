WITH steps AS (
    SELECT id, seq, repo_name, closed_at, loaded_at FROM issue_records WHERE id IS NOT NULL
    UNION SELECT id, NULL, repo_name, closed_at, NULL FROM raw_issues
), compared AS (
    SELECT *, lag(closed_at) OVER history AS previous, row_number() OVER history AS step
    FROM steps
    WINDOW history AS (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id AS issue_id, seq, if(closed_at IS NULL, 'reopened', 'closed') AS change_type, repo_name,
       coalesce(closed_at, previous) AS closed_at, loaded_at
FROM compared
WHERE step > 1 AND (compared.closed_at IS NULL) <> (previous IS NULL)
