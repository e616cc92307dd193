-- params: raw=model_raw; as_of=TIMESTAMP '2024-07-15 00:00:00'
SELECT md5(model_id) AS model_key, model_id, model_name, author, md5(author) AS author_key, pipeline_tag,
       md5(pipeline_tag) AS task_key, library_name, domain_group, popularity_tier, author_type, tags_raw,
       model_age_days, created_at, updated_at, ingested_at
FROM @tag_models[raw={{raw}};as_of={{as_of}}]
