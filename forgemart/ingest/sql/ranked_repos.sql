-- uses: reached_search_pages, repo_elements
SELECT repo_elements.*, (found + pos + 1)::INT AS repo_rank
FROM repo_elements
JOIN reached_search_pages USING (batch_id, page)
WHERE found + pos < num_repos
