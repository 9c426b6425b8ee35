SELECT date_key, full_date, year, quarter, month, strftime(full_date, '%b') AS month_name, week_of_year,
       day_of_month, CAST(day_of_week - 1 AS INTEGER) AS day_of_week, strftime(full_date, '%a') AS day_name,
       day_of_week IN (1, 7) AS is_weekend
FROM dim_date
