-- uses: fn_to_date
SELECT *, year(date_day)::INT AS year, month(date_day)::INT AS month FROM fn_to_date
