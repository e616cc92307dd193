SELECT model_id, downloads_count, 'Negative downloads detected' AS failure_reason
FROM @load_fact_activity WHERE downloads_count < 0
