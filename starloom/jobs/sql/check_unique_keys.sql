SELECT 'stg_models' AS table_name, 'model_id' AS column_name, model_id AS value, count(*) AS occurrences
FROM @stage_models WHERE model_id IS NOT NULL GROUP BY model_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_models', 'model_key', model_key, count(*) FROM @build_dim_models WHERE model_key IS NOT NULL
GROUP BY model_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_models', 'model_id', model_id, count(*) FROM @build_dim_models WHERE model_id IS NOT NULL
GROUP BY model_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM @build_dim_date GROUP BY date_key
HAVING count(*) > 1
UNION ALL
SELECT 'fact', 'activity_id', activity_id, count(*) FROM @load_fact_activity WHERE activity_id IS NOT NULL
GROUP BY activity_id HAVING count(*) > 1
