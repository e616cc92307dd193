-- params: raw=model_raw; as_of=TIMESTAMP '2024-07-15 00:00:00'
SELECT model_id,
       raw_data ->> 'id' AS model_name,
       raw_data ->> 'author' AS author,
       raw_data ->> 'pipeline_tag' AS pipeline_tag,
       raw_data ->> 'library_name' AS library_name,
       coalesce(CAST(raw_data ->> 'downloads' AS BIGINT), 0) AS downloads_count,
       coalesce(CAST(raw_data ->> 'likes' AS BIGINT), 0) AS likes_count,
       CAST(raw_data -> 'tags' AS VARCHAR[]) AS tags_raw,
       CASE WHEN regexp_full_match(raw_data ->> 'createdAt', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
            THEN timezone('UTC', TRY_CAST(raw_data ->> 'createdAt' AS TIMESTAMPTZ)) END AS created_at,
       CASE WHEN regexp_full_match(raw_data ->> 'lastModified', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
            THEN timezone('UTC', TRY_CAST(raw_data ->> 'lastModified' AS TIMESTAMPTZ)) END AS updated_at,
       ingested_at,
       source_file,
       {{as_of}} AS _loaded_at,
       'stg_models' AS _model_name
FROM @keyed_model_rows[raw={{raw}}]
WHERE rn = 1 AND coalesce(CAST(raw_data ->> 'downloads' AS BIGINT), 0) >= 100
