SELECT customer_segment, year, quarter,
       COUNT(DISTINCT order_id) AS orders,
       SUM(total_amount) AS revenue,
       AVG(total_amount) AS avg_order_value
FROM fd
GROUP BY customer_segment, year, quarter
