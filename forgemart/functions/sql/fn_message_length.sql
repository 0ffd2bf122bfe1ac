-- uses: stg_commits
SELECT sha, message_length FROM stg_commits
