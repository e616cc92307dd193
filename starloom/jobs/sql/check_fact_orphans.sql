SELECT activity_id, model_key, 'Missing model dimension key' AS failure_reason
FROM @load_fact_activity f
WHERE model_key IS NOT NULL AND model_key NOT IN (SELECT model_key FROM @build_dim_models WHERE model_key IS NOT NULL)
