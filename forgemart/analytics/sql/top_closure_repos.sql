-- uses: issue_closure_by_repo
SELECT (row_number() OVER (ORDER BY closed_issues DESC, repo_name NULLS LAST))::INT AS ordinal,
       repo_name, closed_issues AS closed, open_issues AS open
FROM issue_closure_by_repo
QUALIFY ordinal <= 5
