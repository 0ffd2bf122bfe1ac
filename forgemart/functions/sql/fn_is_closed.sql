-- uses: stg_issues
SELECT issue_id, is_closed FROM stg_issues
