SELECT CAST(transaction_timestamp AS DATE) AS d, COUNT(*) AS c
FROM fact
WHERE CAST(transaction_timestamp AS DATE) >= CAST((SELECT max(kafka_timestamp) FROM msg) AS DATE) - INTERVAL 40 DAY
GROUP BY 1
ORDER BY 1
