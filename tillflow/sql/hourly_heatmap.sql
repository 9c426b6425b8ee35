SELECT day_name, CAST(hour(transaction_timestamp) AS INTEGER) AS hour_of_day,
       COUNT(*) AS txn_count, SUM(total_amount) AS revenue
FROM fd
GROUP BY day_name, day_of_week, hour(transaction_timestamp)
ORDER BY (day_of_week + 5) % 7, hour_of_day
