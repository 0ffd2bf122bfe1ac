WITH tested (table_name, checked_value) AS (
    SELECT 'raw_issues', state FROM raw_issues
    UNION ALL SELECT 'issue_records', state FROM issue_records
    UNION ALL SELECT 'legacy_issues', state FROM legacy_issues
)
SELECT *, count(*) AS n_records FROM tested WHERE checked_value NOT IN ('open', 'closed') GROUP BY ALL
