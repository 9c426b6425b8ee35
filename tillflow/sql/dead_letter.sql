SELECT kafka_key, raw_json, source_topic, kafka_partition, kafka_offset, kafka_timestamp,
       order_id, product_id, product_name, category, quantity, unit_price, total_amount,
       store_id, store_name, region, state, city, payment_method, customer_segment,
       transaction_timestamp, event_type, _is_duplicate, 'kafka' AS source_system, row_hash
FROM dead_letter
