SELECT transaction_date, COUNT(*) AS sales, COUNT(*) FILTER (WHERE is_late_arrival) AS late_sales,
       COUNT(*) FILTER (WHERE is_late_arrival) / COUNT(*) AS late_share,
       MAX(epoch_us(ingestion_timestamp) // 1000000 - epoch_us(transaction_timestamp) // 1000000) AS max_lag_seconds,
       AVG(epoch_us(ingestion_timestamp) // 1000000 - epoch_us(transaction_timestamp) // 1000000) AS mean_lag_seconds
FROM silver
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
ORDER BY transaction_date
