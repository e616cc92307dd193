WITH stg AS (SELECT * FROM @stage_models),
fact AS (SELECT * FROM @full_refresh_fact),
dm AS (SELECT * FROM @build_dim_models),
dd AS (SELECT * FROM @build_dim_date),
checks AS (
  SELECT 'stg_models.model_id.not_null' AS check_name, (SELECT count(*) FROM stg WHERE model_id IS NULL) AS failures,
         'error' AS severity
  UNION ALL SELECT 'stg_models.model_id.unique', (SELECT count(*) FROM (SELECT model_id FROM stg
         WHERE model_id IS NOT NULL GROUP BY model_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'stg_models.downloads_count.not_null', (SELECT count(*) FROM stg WHERE downloads_count IS NULL), 'error'
  UNION ALL SELECT 'stg_models.downloads_count.min_zero', (SELECT count(*) FROM stg WHERE downloads_count < 0), 'error'
  UNION ALL SELECT 'stg_models.pipeline_tag.accepted_values', (SELECT count(*) FROM @check_accepted_tags), 'warn'
  UNION ALL SELECT 'fact.activity_id.not_null', (SELECT count(*) FROM fact WHERE activity_id IS NULL), 'error'
  UNION ALL SELECT 'fact.activity_id.unique', (SELECT count(*) FROM (SELECT activity_id FROM fact
         WHERE activity_id IS NOT NULL GROUP BY activity_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'fact.model_key.relationships', (SELECT count(*) FROM fact WHERE model_key IS NOT NULL
         AND model_key NOT IN (SELECT model_key FROM dm WHERE model_key IS NOT NULL)), 'error'
  UNION ALL SELECT 'fact.downloads_count.not_null', (SELECT count(*) FROM fact WHERE downloads_count IS NULL), 'error'
  UNION ALL SELECT 'fact.downloads_count.min_zero', (SELECT count(*) FROM fact WHERE downloads_count < 0), 'error'
  UNION ALL SELECT 'dim_models.model_key.not_null', (SELECT count(*) FROM dm WHERE model_key IS NULL), 'error'
  UNION ALL SELECT 'dim_models.model_key.unique', (SELECT count(*) FROM (SELECT model_key FROM dm
         WHERE model_key IS NOT NULL GROUP BY model_key HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'dim_models.model_id.not_null', (SELECT count(*) FROM dm WHERE model_id IS NULL), 'error'
  UNION ALL SELECT 'dim_models.model_id.unique', (SELECT count(*) FROM (SELECT model_id FROM dm
         WHERE model_id IS NOT NULL GROUP BY model_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'dim_date.date_key.not_null', (SELECT count(*) FROM dd WHERE date_key IS NULL), 'error'
  UNION ALL SELECT 'dim_date.date_key.unique', (SELECT count(*) FROM (SELECT date_key FROM dd
         WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'fact.all.recency', (SELECT count(*) FROM @check_fact_recency), 'error'
  UNION ALL SELECT 'fact.all.negative_downloads', (SELECT count(*) FROM fact WHERE downloads_count < 0), 'error'
  UNION ALL SELECT 'fact.all.missing_model_key', (SELECT count(*) FROM fact WHERE model_key IS NOT NULL
         AND model_key NOT IN (SELECT model_key FROM dm WHERE model_key IS NOT NULL)), 'error')
SELECT check_name, CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
