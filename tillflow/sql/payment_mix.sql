SELECT payment_method, year, month,
       COUNT(DISTINCT order_id) AS order_count,
       SUM(total_amount) AS total_revenue,
       SUM(total_amount) / NULLIF(SUM(SUM(total_amount)) OVER (PARTITION BY year, month), 0) AS revenue_share
FROM fd
GROUP BY payment_method, year, month
