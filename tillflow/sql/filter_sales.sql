SELECT sale_key, order_id, product_key, store_key, date_key, quantity, unit_price, total_amount,
       payment_method, customer_segment, transaction_timestamp, full_date, region
FROM sel
