-- uses: fn_to_date
SELECT *, rpad(dayname(date_day), 9, ' ') AS day_name FROM fn_to_date
