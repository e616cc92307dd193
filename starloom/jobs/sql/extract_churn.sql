WITH loads AS (SELECT DISTINCT timezone('UTC', ingested_at) AS ingested_at FROM model_raw),
numbered AS (SELECT ingested_at, row_number() OVER (ORDER BY ingested_at) AS idx FROM loads),
pairs AS (SELECT DISTINCT model_id, ingested_at FROM @keyed_model_rows),
indexed AS (SELECT p.model_id, n.idx FROM pairs p JOIN numbered n USING (ingested_at)),
per_load AS (SELECT n.idx, n.ingested_at, count(i.model_id) AS models,
                    count(prev.model_id) AS kept_models
             FROM numbered n LEFT JOIN indexed i ON i.idx = n.idx
             LEFT JOIN indexed prev ON prev.model_id = i.model_id AND prev.idx = n.idx - 1
             GROUP BY n.idx, n.ingested_at)
SELECT ingested_at, models, models - kept_models AS new_models,
       coalesce(lag(models) OVER (ORDER BY idx) - kept_models, 0) AS gone_models, kept_models
FROM per_load
