SELECT suite, "check", "column", CAST(evaluated AS BIGINT) AS evaluated, CAST(failed AS BIGINT) AS failed,
       failed = 0 AS success
FROM (
SELECT 'bronze' AS suite, 'row_count_between' AS "check", CAST(NULL AS VARCHAR) AS "column", COUNT(*) AS evaluated,
       CASE WHEN COUNT(*) BETWEEN 1 AND 10000000 THEN 0 ELSE 1 END AS failed FROM bronze
UNION ALL SELECT 'silver', 'row_count_between', NULL, COUNT(*),
       CASE WHEN COUNT(*) BETWEEN 1 AND 10000000 THEN 0 ELSE 1 END FROM silver
UNION ALL SELECT 'gold', 'row_count_between', NULL, COUNT(*),
       CASE WHEN COUNT(*) BETWEEN 1 AND 50000000 THEN 0 ELSE 1 END FROM fact
)
