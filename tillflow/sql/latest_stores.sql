SELECT * FROM latest_store
