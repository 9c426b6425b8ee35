SELECT suite, "check", "column", CAST(evaluated AS BIGINT) AS evaluated, CAST(failed AS BIGINT) AS failed,
       failed = 0 AS success
FROM (
SELECT 'silver' AS suite, 'between' AS "check", 'quantity' AS "column", COUNT(quantity) AS evaluated,
       COUNT(*) FILTER (WHERE quantity NOT BETWEEN 1 AND 10000) AS failed FROM silver
UNION ALL SELECT 'silver', 'between', 'unit_price', COUNT(unit_price),
       COUNT(*) FILTER (WHERE unit_price NOT BETWEEN 0 AND 100000) FROM silver
UNION ALL SELECT 'gold', 'between', 'date_key', COUNT(date_key),
       COUNT(*) FILTER (WHERE date_key NOT BETWEEN 20200101 AND 20301231) FROM fact
UNION ALL SELECT 'gold', 'between', 'total_amount', COUNT(total_amount),
       COUNT(*) FILTER (WHERE total_amount NOT BETWEEN 0 AND 1000000) FROM fact
)
