SELECT * FROM (
    SELECT p.product_id, p.product_name, p.category,
           SUM(f.total_amount) AS total_revenue,
           CAST(SUM(f.quantity) AS BIGINT) AS total_units,
           CAST(RANK() OVER (PARTITION BY p.category ORDER BY SUM(f.total_amount) DESC NULLS LAST) AS INTEGER) AS category_rank
    FROM fact f JOIN dim_product p ON f.product_key = p.product_key AND p.is_current
    GROUP BY p.product_id, p.product_name, p.category
) WHERE category_rank <= 10
ORDER BY category, category_rank
