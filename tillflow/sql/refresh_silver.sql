SELECT order_id, product_id, product_name, category, quantity, unit_price, total_amount,
       store_id, store_name, region, state, city, payment_method, customer_segment,
       transaction_timestamp, transaction_date, event_type, ingestion_timestamp,
       'backfill' AS batch_id, row_hash, is_late_arrival,
       (SELECT max(kafka_timestamp) FROM msg) AS processed_timestamp
FROM silver
