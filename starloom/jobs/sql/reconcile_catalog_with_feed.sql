SELECT coalesce(l.model_id, f.model_id) AS model_id,
       CASE WHEN l.model_id IS NOT NULL AND f.model_id IS NOT NULL THEN 'both'
            WHEN l.model_id IS NOT NULL THEN 'catalog_only' ELSE 'feed_only' END AS status
FROM (SELECT DISTINCT id AS model_id FROM hub_models WHERE id IS NOT NULL) l
FULL OUTER JOIN (SELECT model_id FROM @stage_models) f ON l.model_id = f.model_id
