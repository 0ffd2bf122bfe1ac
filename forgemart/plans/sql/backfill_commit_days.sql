SELECT timezone('UTC', committed_at)::DATE AS date_day, count(*) FILTER (is_stored) AS commits_before,
       count(*) FILTER (NOT is_stored) AS commits_added, count(*) AS commits_after
FROM (SELECT committed_at, true AS is_stored FROM raw_commits
      UNION ALL SELECT committed_at, false FROM legacy_commits ANTI JOIN raw_commits USING (sha))
GROUP BY date_day
HAVING commits_added > 0
