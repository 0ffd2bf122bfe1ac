-- uses: insert_new_commits
SELECT timezone('UTC', committed_at)::DATE AS date_day, count(*) AS num_commits,
       count(*) FILTER (sha NOT IN (SELECT sha FROM raw_commits)) AS new_commits
FROM insert_new_commits
GROUP BY date_day
