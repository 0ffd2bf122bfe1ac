-- uses: date_spine
SELECT strftime(date_day, '%Y%m%d')::INT AS date_key, date_day, year(date_day)::INT AS year,
       month(date_day)::INT AS month, dayofweek(date_day)::INT AS day_of_week,
       rpad(dayname(date_day), 9, ' ') AS day_name
FROM date_spine
