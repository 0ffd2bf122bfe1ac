SELECT * EXCLUDE (seq)
FROM (SELECT NULL::BIGINT AS seq, * FROM raw_commits UNION ALL SELECT * FROM commit_records)
WHERE sha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sha ORDER BY seq NULLS FIRST) = 1
