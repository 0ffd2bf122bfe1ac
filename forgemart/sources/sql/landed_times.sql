-- uses: landed_elements
-- The instant of every text that a landed element gives as a time, if it names one.
SELECT written, TRY_CAST(written AS TIMESTAMPTZ) AS instant
FROM (
    SELECT DISTINCT unnest(item ->> ['$.commit.author.date', '$.created_at', '$.closed_at']) AS written
    FROM landed_elements
)
WHERE written NOT LIKE '0000%' AND regexp_full_match(
    written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
