SELECT language, day_of_week, hour_of_day, count(*) AS num_commits,
       count(*) / sum(count(*)) OVER (PARTITION BY language) AS language_share,
       avg(length(message)) AS avg_message_length
FROM (
    SELECT lower(language) AS language, dayofweek(timezone('UTC', committed_at))::INT AS day_of_week,
           hour(timezone('UTC', committed_at))::INT AS hour_of_day, message
    FROM raw_commits
    LEFT JOIN raw_repos ON name = repo_name
    WHERE committed_at IS NOT NULL
)
GROUP BY language, day_of_week, hour_of_day
