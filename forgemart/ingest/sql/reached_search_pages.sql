-- uses: landed_pages
-- The search pages that a run gets to, with the number of elements it has found before them.
SELECT this.batch_id, this.page, this.malformed, num_repos,
       coalesce(sum(earlier.elements), 0) AS found
FROM landed_pages AS this
JOIN fetch_runs USING (batch_id)
LEFT JOIN landed_pages AS earlier
       ON earlier.table_name = this.table_name AND earlier.batch_id = this.batch_id
      AND earlier.page BETWEEN 1 AND this.page - 1 AND earlier.elements > 0
WHERE this.table_name = 'repo_pages'
GROUP BY ALL
HAVING count(earlier.page) = this.page - 1
