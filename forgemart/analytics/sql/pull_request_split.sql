-- uses: issue_elements
SELECT owner, repo_name,
       count(*) FILTER (NOT is_pull_request) AS issues,
       count(closed_at) FILTER (NOT is_pull_request) AS closed_issues,
       count(*) FILTER (is_pull_request) AS pull_requests,
       count(closed_at) FILTER (is_pull_request) AS closed_pull_requests
FROM (
    SELECT * FROM issue_elements
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (batch_id, owner, repo_name, page, pos) DESC) = 1
)
GROUP BY ALL
