-- uses: landed_pages
SELECT table_name, batch_id, owner, repo, page, elements
FROM landed_pages AS this
JOIN fetch_runs USING (batch_id)
WHERE table_name <> 'repo_pages'
  AND page BETWEEN 1 AND if(table_name = 'commit_pages', max_commit_pages, 1)
  AND (elements > 0 OR malformed)
  AND page - 1 = (
      SELECT count(*) FROM landed_pages AS earlier
      WHERE earlier.table_name = this.table_name AND earlier.batch_id = this.batch_id
        AND earlier.owner = this.owner AND earlier.repo = this.repo
        AND earlier.page BETWEEN 1 AND this.page - 1 AND earlier.elements > 0)
