SELECT sha256(product_id) AS product_key, product_id, product_name, category, current_unit_price,
       CAST((SELECT ts FROM load_time) AS DATE) AS effective_from, CAST(NULL AS DATE) AS effective_to,
       true AS is_current
FROM staged_products
