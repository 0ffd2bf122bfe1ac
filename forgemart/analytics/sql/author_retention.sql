-- uses: named_commits
WITH active AS (
    SELECT author_name, date_trunc('month', timezone('UTC', committed_at))::DATE AS month,
           min(month) OVER (PARTITION BY author_name) AS cohort_month
    FROM named_commits
    WHERE committed_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT author_name) AS cohort_size FROM active GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT author_name) AS active_authors, cohort_size,
       active_authors / cohort_size AS retention
FROM active
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
