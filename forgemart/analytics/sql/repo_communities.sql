-- uses: author_links
-- Labels go from repositories to authors in even steps, and back in odd ones.
WITH RECURSIVE edges (parity, source, target) AS (
    SELECT 0, repo_name, author_name FROM author_links
    UNION ALL SELECT 1, author_name, repo_name FROM author_links
), labels (step, node, community) AS (
    SELECT DISTINCT 0, repo_name, repo_name FROM author_links
    UNION ALL
    SELECT step + 1, target, first(community ORDER BY votes DESC, community)
    FROM (
        SELECT step, target, community, count(*) AS votes
        FROM labels JOIN edges ON source = node AND parity = step % 2
        WHERE step < 20
        GROUP BY ALL
    )
    GROUP BY step, target
)
SELECT node AS repo_name, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labels
WHERE step = 20
