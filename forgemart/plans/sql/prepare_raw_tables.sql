-- uses: migrated_issues
WITH commits AS (
    SELECT *, TIMESTAMPTZ '2024-03-01 06:00:00+00' AS fetched_at FROM legacy_commits
), measured (table_name, names, types, row_count, filled, newest) AS (
    SELECT 'raw_repos',
           ['id', 'name', 'owner', 'stars', 'forks', 'language', 'description', 'url', 'fetched_at'],
           ['bigint', 'string', 'string', 'int', 'int', 'string', 'string', 'string', 'timestamp'],
           0, [0, 0, 0, 0, 0, 0, 0, 0, 0], []
    UNION ALL
    SELECT 'raw_commits', ['sha', 'repo_name', 'author_name', 'message', 'committed_at', 'fetched_at'],
           ['string', 'string', 'string', 'string', 'timestamp', 'timestamp'], count(*),
           [count(sha), count(repo_name), count(author_name), count(message), count(committed_at),
            count(fetched_at)],
           [NULL, NULL, NULL, NULL, max(committed_at), max(fetched_at)]
    FROM commits
    UNION ALL
    SELECT 'raw_issues', ['id', 'repo_name', 'title', 'state', 'created_at', 'closed_at', 'fetched_at'],
           ['bigint', 'string', 'string', 'string', 'timestamp', 'timestamp', 'timestamp'], count(*),
           [count(id), count(repo_name), count(title), count(state), count(created_at),
            count(closed_at), count(fetched_at)],
           [NULL, NULL, NULL, NULL, max(created_at), max(closed_at), max(fetched_at)]
    FROM migrated_issues
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal,
       unnest(types) AS data_type, row_count, row_count - unnest(filled) AS null_count,
       unnest(newest) AS newest
FROM measured
