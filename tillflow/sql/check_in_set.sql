SELECT suite, "check", "column", CAST(evaluated AS BIGINT) AS evaluated, CAST(failed AS BIGINT) AS failed,
       failed = 0 AS success
FROM (
SELECT 'bronze' AS suite, 'in_set' AS "check", 'event_type' AS "column", COUNT(event_type) AS evaluated,
       COUNT(*) FILTER (WHERE event_type NOT IN ('purchase', 'return', 'exchange')) AS failed FROM bronze
UNION ALL SELECT 'silver', 'in_set', 'payment_method', COUNT(payment_method),
       COUNT(*) FILTER (WHERE payment_method NOT IN ('credit_card', 'debit_card', 'cash', 'mobile_pay', 'unknown')) FROM silver
)
