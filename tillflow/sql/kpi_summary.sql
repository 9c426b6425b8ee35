SELECT COUNT(DISTINCT order_id) AS orders, SUM(total_amount) AS revenue, AVG(total_amount) AS aov,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM sel
