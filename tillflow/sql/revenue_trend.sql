SELECT full_date, SUM(total_amount) AS rev FROM sel GROUP BY full_date ORDER BY full_date
