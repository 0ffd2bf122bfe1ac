-- uses: build_warehouse
-- with: raw_commits = unambiguous_commits, raw_issues = unambiguous_issues
SELECT * FROM build_warehouse
