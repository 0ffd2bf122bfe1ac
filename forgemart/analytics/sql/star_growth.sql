WITH ends AS (
    SELECT id AS repo_id, last(name ORDER BY seq) AS repo_name,
           arg_min(stars, seq) AS first_stars, arg_max(stars, seq) AS last_stars,
           last_stars::BIGINT - first_stars AS stars_gained,
           (epoch_us(arg_max(loaded_at, seq)) - epoch_us(arg_min(loaded_at, seq))) / 86400e6 AS span
    FROM repo_records
    WHERE id IS NOT NULL AND stars IS NOT NULL
    GROUP BY id
)
SELECT * EXCLUDE (span), if(span > 0, stars_gained / span, NULL) AS stars_per_day,
       rank() OVER (ORDER BY stars_gained DESC) AS growth_rank
FROM ends
