-- uses: stg_issues
SELECT issue_id, days_to_close FROM stg_issues
