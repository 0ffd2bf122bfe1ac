-- uses: ranked_repos, loaded_runs
-- What the loadable runs submit, in the shape of flat records.
SELECT row_number() OVER (ORDER BY batch_id, repo_rank) AS seq,
       id, name, owner, stars, forks, language, description, url, fetched_at AS loaded_at
FROM ranked_repos
JOIN loaded_runs USING (batch_id)
