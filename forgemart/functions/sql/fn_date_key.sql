-- uses: fn_to_date
SELECT *, strftime(date_day, '%Y%m%d')::INT AS date_key FROM fn_to_date
