WITH a AS (SELECT * FROM @build_dim_models[raw=(@first_run_raw);as_of=TIMESTAMP '2024-04-01 00:00:00']),
b AS (SELECT * FROM @build_dim_models)
SELECT * FROM b
UNION ALL
SELECT * FROM a WHERE model_id NOT IN (SELECT model_id FROM b)
