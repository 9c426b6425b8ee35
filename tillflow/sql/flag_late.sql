SELECT source_topic, kafka_partition, kafka_offset, order_id, is_late_arrival FROM bronze_late
