-- uses: fact_issues
-- with: raw_issues = upsert_issues
SELECT * FROM fact_issues
