SELECT md5(model_id || '-' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')) AS activity_id,
       md5(model_id) AS model_key, md5(author) AS author_key, md5(pipeline_tag) AS task_key,
       CASE WHEN activity_date >= DATE '2020-01-01' THEN CAST(strftime(activity_date, '%Y%m%d') AS INTEGER) END
         AS activity_date_key,
       model_id, author, pipeline_tag, library_name, popularity_tier, downloads_count, likes_count,
       likes_per_1k_downloads, model_age_days, activity_date, ingested_at
FROM @tagged_observations
