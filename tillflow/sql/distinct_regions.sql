SELECT DISTINCT region FROM dim_store WHERE region IS NOT NULL ORDER BY region
