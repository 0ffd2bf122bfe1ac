-- uses: trending_repos, commit_velocity, issue_closure_by_repo
SELECT 'trending_repos' AS card, ordinal::BIGINT AS ordinal, repo_name AS label,
       stars::BIGINT AS amount, NULL::BIGINT AS second_amount
FROM trending_repos
UNION ALL
SELECT 'commit_velocity', row_number() OVER (ORDER BY date_day NULLS LAST), date_day::VARCHAR,
       num_commits, NULL
FROM commit_velocity
UNION ALL
SELECT 'issue_closure_by_repo', row_number() OVER (ORDER BY closed_issues DESC, repo_name NULLS LAST),
       repo_name, closed_issues, open_issues
FROM issue_closure_by_repo
