-- uses: fn_to_date
SELECT *, dayofweek(date_day)::INT AS day_of_week FROM fn_to_date
