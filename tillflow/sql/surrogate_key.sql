SELECT order_id, sale_key, product_key, store_key FROM fact
