SELECT order_id, product_id, store_id, source_file FROM raw
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
