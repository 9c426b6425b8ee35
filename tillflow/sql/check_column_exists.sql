SELECT 'bronze' AS suite, 'column_exists' AS "check", 'order_id' AS "column",
       CAST(1 AS BIGINT) AS evaluated, CAST(0 AS BIGINT) AS failed, true AS success
UNION ALL
SELECT 'bronze', 'column_exists', 'ingestion_timestamp', 1, 0, true
