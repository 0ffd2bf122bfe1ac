-- uses: stg_commits
SELECT sha, message_preview FROM stg_commits
