-- uses: upsert_issues
-- with: raw_issues = migrated_issues
SELECT * FROM upsert_issues
