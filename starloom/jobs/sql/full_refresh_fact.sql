-- params: raw=model_raw; as_of=TIMESTAMP '2024-07-15 00:00:00'
SELECT md5(model_id || '-' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) AS activity_id,
       md5(model_id) AS model_key, md5(author) AS author_key, md5(pipeline_tag) AS task_key,
       CASE WHEN CAST(ingested_at AS DATE) BETWEEN DATE '2020-01-01' AND CAST({{as_of}} AS DATE)
            THEN CAST(strftime(ingested_at, '%Y%m%d') AS INTEGER) END AS activity_date_key,
       model_id, author, pipeline_tag, library_name, popularity_tier, downloads_count, likes_count,
       likes_per_1k_downloads, model_age_days, CAST(ingested_at AS DATE) AS activity_date, ingested_at
FROM @tag_models[raw={{raw}};as_of={{as_of}}]
