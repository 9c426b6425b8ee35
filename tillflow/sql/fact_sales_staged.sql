SELECT * FROM fact_staged
