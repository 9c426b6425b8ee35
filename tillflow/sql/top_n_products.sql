SELECT p.product_name, p.category, SUM(f.total_amount) AS rev
FROM fact f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_product p ON f.product_key = p.product_key AND p.is_current
WHERE d.full_date BETWEEN (SELECT d FROM as_of) - INTERVAL 30 DAY AND (SELECT d FROM as_of)
GROUP BY p.product_name, p.category
ORDER BY rev DESC NULLS LAST, p.product_name NULLS LAST, p.category NULLS LAST
LIMIT 10
