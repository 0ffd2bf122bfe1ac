-- uses: newest_loads
SELECT table_name, max_loaded_at, floor(age)::BIGINT AS age_seconds,
       CASE WHEN age <= 86400 THEN 'pass' WHEN age <= 3 * 86400 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT *, (epoch_us(TIMESTAMP '2025-03-02 06:00:00') - epoch_us(max_loaded_at)) / 1e6 AS age
    FROM newest_loads
)
