-- uses: author_links
WITH RECURSIVE links AS (
    SELECT repo_name, author_name, count(*) OVER (PARTITION BY repo_name) AS authors,
           count(*) OVER (PARTITION BY author_name) AS repos, count(DISTINCT repo_name) OVER () AS n
    FROM author_links
), scores (step, repo_name, authors, score) AS (
    SELECT DISTINCT 0, repo_name, authors, 1 / n FROM links
    UNION ALL
    SELECT step + 1, repo_name, authors, 0.15 / n + 0.85 * sum(received / repos)
    FROM (
        SELECT step, author_name, sum(score / links.authors) AS received
        FROM scores JOIN links USING (repo_name)
        WHERE step < 20
        GROUP BY step, author_name
    )
    JOIN links USING (author_name)
    GROUP BY step, repo_name, authors, n
)
SELECT repo_name, authors, score FROM scores WHERE step = 20
