SELECT * FROM fact WHERE transaction_timestamp >= (SELECT ts FROM as_of) - INTERVAL 1 DAY
