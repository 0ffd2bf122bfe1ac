-- uses: upsert_issues
-- with: issue_records = early_issue_records
SELECT * FROM upsert_issues
