WITH r1 AS (SELECT * FROM @tag_models[raw=(@first_run_raw);as_of=TIMESTAMP '2024-04-01 00:00:00']),
r2 AS (SELECT * FROM @tag_models),
v1 AS (SELECT model_id, model_name, author, pipeline_tag, library_name, downloads_count, likes_count,
              popularity_tier, domain_group, created_at, updated_at,
              coalesce(updated_at, TIMESTAMP '2024-04-01 00:00:00') AS valid_from FROM r1),
old AS (SELECT v1.*, CASE WHEN r2.model_id IS NULL THEN TIMESTAMP '2024-07-15 00:00:00'
                          WHEN r2.updated_at > v1.valid_from THEN r2.updated_at END AS valid_to
        FROM v1 LEFT JOIN r2 ON r2.model_id = v1.model_id),
new AS (SELECT r2.model_id, r2.model_name, r2.author, r2.pipeline_tag, r2.library_name, r2.downloads_count,
               r2.likes_count, r2.popularity_tier, r2.domain_group, r2.created_at, r2.updated_at,
               CASE WHEN v1.model_id IS NULL THEN coalesce(r2.updated_at, TIMESTAMP '2024-07-15 00:00:00')
                    ELSE r2.updated_at END AS valid_from,
               CAST(NULL AS TIMESTAMP) AS valid_to
        FROM r2 LEFT JOIN v1 ON v1.model_id = r2.model_id
        WHERE v1.model_id IS NULL OR r2.updated_at > v1.valid_from)
SELECT model_id, model_name, author, pipeline_tag, library_name, downloads_count, likes_count, popularity_tier,
       domain_group, created_at, updated_at,
       md5(model_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id, valid_from, valid_to
FROM (SELECT * FROM old UNION ALL SELECT * FROM new)
