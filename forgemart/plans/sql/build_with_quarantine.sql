-- uses: build_on_unambiguous
SELECT model, status, row_count,
       CASE WHEN model LIKE '%commits' THEN (SELECT count(*) FROM raw_commits) - row_count
            WHEN model LIKE '%issues' THEN (SELECT count(*) FROM raw_issues) - row_count
            ELSE 0 END AS quarantined
FROM build_on_unambiguous
