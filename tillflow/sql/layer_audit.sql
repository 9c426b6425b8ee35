SELECT 'messages' AS measure, (SELECT COUNT(*) FROM msg) AS value
UNION ALL SELECT 'bronze_valid', (SELECT COUNT(*) FROM bronze)
UNION ALL SELECT 'dead_letter', (SELECT COUNT(*) FROM dead_letter)
UNION ALL SELECT 'silver_input', (SELECT COUNT(*) FROM bronze)
UNION ALL SELECT 'silver_kept', (SELECT COUNT(*) FROM silver)
UNION ALL SELECT 'dedup_removed', (SELECT COUNT(*) FROM bronze) - (SELECT COUNT(*) FROM silver)
UNION ALL SELECT 'late_rows', (SELECT COUNT(*) FROM silver WHERE is_late_arrival)
UNION ALL SELECT 'fact_rows', (SELECT COUNT(*) FROM fact)
UNION ALL SELECT 'dim_store_rows', (SELECT COUNT(*) FROM dim_store)
UNION ALL SELECT 'dim_date_rows', (SELECT COUNT(*) FROM dim_date)
UNION ALL SELECT 'dim_product_rows', (
    SELECT COUNT(*) FROM (
        SELECT product_id, k,
               LAG(k) OVER w IS NULL
               OR product_name IS DISTINCT FROM LAG(product_name) OVER w
               OR category IS DISTINCT FROM LAG(category) OVER w
               OR current_unit_price IS DISTINCT FROM LAG(current_unit_price) OVER w AS changed
        FROM (
            SELECT r.k, s.product_id, s.product_name, s.category, s.unit_price AS current_unit_price
            FROM history_runs r
            JOIN silver s ON s.product_id IS NOT NULL AND (r.cutoff IS NULL OR s.ingestion_timestamp < r.cutoff)
            QUALIFY row_number() OVER (
                PARTITION BY r.k, s.product_id ORDER BY s.transaction_timestamp DESC NULLS LAST, s.order_id DESC) = 1
        )
        WINDOW w AS (PARTITION BY product_id ORDER BY k)
    ) WHERE changed)
