-- uses: early_issues, upsert_issues
SELECT later.id AS issue_id, if(early.id IS NULL, 'added', 'changed') AS change_type,
       early.state AS old_state, early.closed_at AS old_closed_at,
       later.state AS new_state, later.closed_at AS new_closed_at
FROM upsert_issues AS later
LEFT JOIN early_issues AS early ON early.id = later.id
WHERE early.id IS NULL OR early.state IS DISTINCT FROM later.state
   OR early.closed_at IS DISTINCT FROM later.closed_at
