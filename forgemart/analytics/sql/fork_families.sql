WITH RECURSIVE sightings AS (
    SELECT *, count(*) OVER (PARTITION BY sha) > 1 AS is_shared
    FROM (SELECT sha, repo_name FROM raw_commits UNION SELECT sha, repo_name FROM commit_records)
    WHERE sha IS NOT NULL AND repo_name IS NOT NULL
), related AS (
    SELECT DISTINCT a.repo_name AS here, b.repo_name AS there
    FROM sightings AS a JOIN sightings AS b USING (sha)
), reached (repo_name, kin) AS (
    SELECT here, there FROM related
    UNION
    SELECT repo_name, there FROM reached JOIN related ON here = kin
)
SELECT *
FROM (SELECT repo_name, min(kin) AS family, count(*) AS family_size FROM reached GROUP BY ALL)
JOIN (SELECT repo_name, count(*) FILTER (is_shared) AS shared_commits FROM sightings GROUP BY ALL)
USING (repo_name)
