SELECT full_date, year, month_name, day_name, is_weekend,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
       SUM(total_amount) AS total_revenue,
       AVG(total_amount) AS avg_order_value,
       COUNT(DISTINCT store_key) AS active_stores
FROM fd
GROUP BY full_date, year, month_name, day_name, is_weekend
ORDER BY full_date DESC
