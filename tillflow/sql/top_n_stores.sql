SELECT store_name, region, SUM(total_amount) AS rev FROM sel
GROUP BY store_name, region
ORDER BY rev DESC NULLS LAST, store_name NULLS LAST, region NULLS LAST
LIMIT 15
