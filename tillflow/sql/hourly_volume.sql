SELECT date_trunc('hour', transaction_timestamp) AS hr, COUNT(*) AS cnt
FROM fact
WHERE transaction_timestamp >= (SELECT max(kafka_timestamp) FROM msg) - INTERVAL 1 DAY
GROUP BY 1
ORDER BY 1
