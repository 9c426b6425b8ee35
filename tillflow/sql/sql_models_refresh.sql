-- The SQL-path model tests: failing rows per test.
SELECT test, CAST(failed AS BIGINT) AS failed, failed = 0 AS success FROM (
    SELECT 'not_null_raw_sales_order_id' AS test, COUNT(*) FILTER (WHERE order_id IS NULL) AS failed FROM raw
    UNION ALL SELECT 'not_null_raw_sales_product_id' AS test, COUNT(*) FILTER (WHERE product_id IS NULL) AS failed FROM raw
    UNION ALL SELECT 'not_null_raw_sales_store_id' AS test, COUNT(*) FILTER (WHERE store_id IS NULL) AS failed FROM raw
    UNION ALL SELECT 'not_null_stg_transactions_order_id' AS test, COUNT(*) FILTER (WHERE order_id IS NULL) AS failed FROM staged
    UNION ALL SELECT 'not_null_stg_transactions_product_id' AS test, COUNT(*) FILTER (WHERE product_id IS NULL) AS failed FROM staged
    UNION ALL SELECT 'not_null_stg_transactions_store_id' AS test, COUNT(*) FILTER (WHERE store_id IS NULL) AS failed FROM staged
    UNION ALL SELECT 'unique_stg_transactions_order_id', (SELECT COUNT(*) FROM (SELECT order_id FROM staged WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null_stg_products_product_id' AS test, COUNT(*) FILTER (WHERE product_id IS NULL) AS failed FROM staged_products
    UNION ALL SELECT 'unique_stg_products_product_id', (SELECT COUNT(*) FROM (SELECT product_id FROM staged_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null_stg_stores_store_id' AS test, COUNT(*) FILTER (WHERE store_id IS NULL) AS failed FROM staged_stores
    UNION ALL SELECT 'unique_stg_stores_store_id', (SELECT COUNT(*) FROM (SELECT store_id FROM staged_stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null_fact_sales_sale_key' AS test, COUNT(*) FILTER (WHERE sale_key IS NULL) AS failed FROM fact_staged
    UNION ALL SELECT 'unique_fact_sales_sale_key', (SELECT COUNT(*) FROM (SELECT sale_key FROM fact_staged WHERE sale_key IS NOT NULL GROUP BY sale_key HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null_dim_product_product_key' AS test, COUNT(*) FILTER (WHERE product_key IS NULL) AS failed FROM (SELECT sha256(product_id) AS product_key FROM staged_products)
    UNION ALL SELECT 'unique_dim_product_product_key', (SELECT COUNT(*) FROM (SELECT product_key FROM (SELECT sha256(product_id) AS product_key FROM staged_products) WHERE product_key IS NOT NULL GROUP BY product_key HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null_dim_store_store_key' AS test, COUNT(*) FILTER (WHERE store_key IS NULL) AS failed FROM (SELECT sha256(store_id) AS store_key FROM staged_stores)
    UNION ALL SELECT 'unique_dim_store_store_key', (SELECT COUNT(*) FROM (SELECT store_key FROM (SELECT sha256(store_id) AS store_key FROM staged_stores) WHERE store_key IS NOT NULL GROUP BY store_key HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null_dim_date_date_key' AS test, COUNT(*) FILTER (WHERE date_key IS NULL) AS failed FROM dim_date
    UNION ALL SELECT 'unique_dim_date_date_key', (SELECT COUNT(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null_fact_sales_product_key' AS test, COUNT(*) FILTER (WHERE product_key IS NULL) AS failed FROM fact_staged
    UNION ALL SELECT 'relationships_fact_sales_product_key', COUNT(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM (SELECT sha256(product_id) AS product_key FROM staged_products))) FROM fact_staged
    UNION ALL SELECT 'not_null_fact_sales_store_key' AS test, COUNT(*) FILTER (WHERE store_key IS NULL) AS failed FROM fact_staged
    UNION ALL SELECT 'relationships_fact_sales_store_key', COUNT(*) FILTER (WHERE store_key IS NOT NULL AND store_key NOT IN (SELECT store_key FROM (SELECT sha256(store_id) AS store_key FROM staged_stores))) FROM fact_staged
    UNION ALL SELECT 'not_null_fact_sales_date_key' AS test, COUNT(*) FILTER (WHERE date_key IS NULL) AS failed FROM fact_staged
    UNION ALL SELECT 'relationships_fact_sales_date_key', COUNT(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact_staged
    UNION ALL SELECT 'assert_positive_revenue', COUNT(*) FILTER (WHERE total_amount < 0) FROM fact_staged
)
