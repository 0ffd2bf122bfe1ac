-- uses: landed_pages
SELECT table_name, batch_id, owner, repo, page,
       (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
FROM landed_pages
