SELECT suite, "check", "column", CAST(evaluated AS BIGINT) AS evaluated, CAST(failed AS BIGINT) AS failed,
       failed = 0 AS success
FROM (
SELECT 'silver' AS suite, 'unique' AS "check", 'order_id' AS "column",
       COALESCE(SUM(n), 0) AS evaluated, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS failed
FROM (SELECT order_id, COUNT(*) AS n FROM silver WHERE order_id IS NOT NULL GROUP BY order_id)
UNION ALL
SELECT 'gold', 'unique', 'sale_key', COALESCE(SUM(n), 0), COALESCE(SUM(n) FILTER (WHERE n > 1), 0)
FROM (SELECT sale_key, COUNT(*) AS n FROM fact WHERE sale_key IS NOT NULL GROUP BY sale_key)
)
