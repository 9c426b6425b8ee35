SELECT suite, "check", "column", CAST(evaluated AS BIGINT) AS evaluated, CAST(failed AS BIGINT) AS failed,
       failed = 0 AS success
FROM (
SELECT 'bronze' AS suite, 'regex' AS "check", 'order_id' AS "column", COUNT(order_id) AS evaluated,
       COUNT(*) FILTER (WHERE NOT regexp_full_match(order_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS failed
FROM bronze
)
