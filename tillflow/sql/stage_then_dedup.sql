SELECT order_id, product_id, total_amount, transaction_timestamp, payment_method FROM staged
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file NULLS LAST, file_row NULLS LAST) = 1
