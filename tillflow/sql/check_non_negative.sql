SELECT sale_key, total_amount FROM fact WHERE total_amount < 0
