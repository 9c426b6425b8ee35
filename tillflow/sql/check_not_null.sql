SELECT suite, "check", "column", CAST(evaluated AS BIGINT) AS evaluated, CAST(failed AS BIGINT) AS failed,
       failed = 0 AS success
FROM (
SELECT 'bronze' AS suite, 'not_null' AS "check", 'order_id' AS "column", COUNT(*) AS evaluated,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS failed FROM bronze
UNION ALL SELECT 'silver', 'not_null', 'order_id', COUNT(*), COUNT(*) FILTER (WHERE order_id IS NULL) FROM silver
UNION ALL SELECT 'silver', 'not_null', 'product_id', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL) FROM silver
UNION ALL SELECT 'gold', 'not_null', 'product_key', COUNT(*), COUNT(*) FILTER (WHERE product_key IS NULL) FROM fact
UNION ALL SELECT 'gold', 'not_null', 'store_key', COUNT(*), COUNT(*) FILTER (WHERE store_key IS NULL) FROM fact
UNION ALL SELECT 'gold', 'not_null', 'date_key', COUNT(*), COUNT(*) FILTER (WHERE date_key IS NULL) FROM fact
)
