SELECT p.kafka_key, p.raw_json, p.source_topic, p.kafka_partition, p.kafka_offset, p.kafka_timestamp,
       p.order_id, p.product_id, p.product_name, p.category, p.quantity, p.unit_price, p.total_amount,
       p.store_id, p.store_name, p.region, p.state, p.city, p.payment_method, p.customer_segment,
       p.transaction_timestamp, p.event_type, p._is_duplicate
FROM sale_messages m
JOIN parsed p ON m.topic = p.source_topic AND m."partition" = p.kafka_partition AND m."offset" = p.kafka_offset
