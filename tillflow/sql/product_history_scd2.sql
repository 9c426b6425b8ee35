SELECT sha256(product_id) AS product_key,
       sha256(product_id || '||' || CAST(version AS VARCHAR)) AS product_version_key,
       product_id, CAST(version AS INTEGER) AS version, product_name, category, current_unit_price,
       effective_from,
       LEAD(effective_from) OVER (PARTITION BY product_id ORDER BY version) AS effective_to,
       LEAD(effective_from) OVER (PARTITION BY product_id ORDER BY version) IS NULL AS is_current
FROM (
    SELECT *, SUM(CAST(changed AS INTEGER)) OVER (PARTITION BY product_id ORDER BY k) AS version
    FROM (
        SELECT product_id, k, run_date AS effective_from, product_name, category, current_unit_price,
               LAG(k) OVER w IS NULL
               OR product_name IS DISTINCT FROM LAG(product_name) OVER w
               OR category IS DISTINCT FROM LAG(category) OVER w
               OR current_unit_price IS DISTINCT FROM LAG(current_unit_price) OVER w AS changed
        FROM (
            SELECT r.k, r.run_date, s.product_id, s.product_name, s.category, s.unit_price AS current_unit_price
            FROM history_runs r
            JOIN silver s ON s.product_id IS NOT NULL AND (r.cutoff IS NULL OR s.ingestion_timestamp < r.cutoff)
            QUALIFY row_number() OVER (
                PARTITION BY r.k, s.product_id ORDER BY s.transaction_timestamp DESC NULLS LAST, s.order_id DESC) = 1
        )
        WINDOW w AS (PARTITION BY product_id ORDER BY k)
    )
)
WHERE changed
