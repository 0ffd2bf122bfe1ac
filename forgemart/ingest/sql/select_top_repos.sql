-- uses: filter_language
SELECT (row_number() OVER (ORDER BY stars DESC NULLS LAST, id))::INT AS repo_rank,
       * EXCLUDE (fetched_at)
FROM filter_language
QUALIFY repo_rank <= 50
