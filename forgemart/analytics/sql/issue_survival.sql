WITH observed AS (
    SELECT TIMESTAMPTZ '2025-03-02 06:00:00+00' AS clock,
           year(timezone('UTC', created_at))::INT AS cohort_year,
           coalesce(closed_at <= clock, false) AS is_closed,
           epoch_us(if(is_closed, closed_at, clock)) - epoch_us(created_at) AS micros,
           (greatest(micros, 0) // 86400000000)::INT AS age_days
    FROM raw_issues
    WHERE created_at <= clock
), steps AS (
    SELECT cohort_year, age_days, at_risk, count(*) AS closed
    FROM (
        SELECT *, count(*) OVER (PARTITION BY cohort_year ORDER BY age_days DESC) AS at_risk
        FROM observed
    )
    WHERE is_closed
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY cohort_year ORDER BY age_days) AS still_open
FROM steps
