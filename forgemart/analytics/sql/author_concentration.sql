-- uses: author_links
SELECT repo_name, sum(made)::BIGINT AS commits, count(*) AS authors,
       first(author_name ORDER BY made DESC, author_name) AS top_author,
       max(made) / sum(made) AS top_share, count(*) FILTER (2 * above < total) AS core_authors
FROM (
    SELECT *, sum(made) OVER (PARTITION BY repo_name) AS total,
           sum(made) OVER (PARTITION BY repo_name ORDER BY made DESC, author_name) - made AS above
    FROM author_links
)
GROUP BY repo_name
