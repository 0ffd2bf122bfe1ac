SELECT sha, timezone('UTC', committed_at)::DATE AS date_day FROM raw_commits
