SELECT date_trunc('hour', transaction_timestamp) AS hour_bucket,
       COUNT(*) AS transaction_count, SUM(total_amount) AS hourly_revenue
FROM fact
WHERE transaction_timestamp >= (SELECT max(kafka_timestamp) FROM msg) - INTERVAL 1 DAY
GROUP BY 1
ORDER BY 1 DESC
