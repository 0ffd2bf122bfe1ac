-- uses: upsert_issues
-- with: issue_records = submitted_issues
SELECT * FROM upsert_issues
