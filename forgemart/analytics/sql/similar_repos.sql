-- uses: author_links
WITH links AS (SELECT *, count(*) OVER (PARTITION BY repo_name) AS size FROM author_links)
SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared_authors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM links AS a
JOIN links AS b ON a.author_name = b.author_name AND a.repo_name < b.repo_name
GROUP BY repo_a, repo_b, a.size, b.size
HAVING count(*) >= 2 AND 5 * count(*) >= a.size + b.size - count(*)
