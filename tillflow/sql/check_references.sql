SELECT suite, "check", "column", CAST(evaluated AS BIGINT) AS evaluated, CAST(failed AS BIGINT) AS failed,
       failed = 0 AS success
FROM (
SELECT 'gold' AS suite, 'relationships' AS "check", 'product_key' AS "column", COUNT(*) AS evaluated,
       COUNT(*) FILTER (WHERE product_key NOT IN (SELECT product_key FROM dim_product WHERE is_current)) AS failed
FROM fact WHERE product_key IS NOT NULL
UNION ALL SELECT 'gold', 'relationships', 'store_key', COUNT(*),
       COUNT(*) FILTER (WHERE store_key NOT IN (SELECT store_key FROM dim_store))
FROM fact WHERE store_key IS NOT NULL
UNION ALL SELECT 'gold', 'relationships', 'date_key', COUNT(*),
       COUNT(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM dim_date))
FROM fact WHERE date_key IS NOT NULL
)
