SELECT raw_data ->> 'modelId' AS model_id, raw_data ->> 'id' AS model_name, raw_data ->> 'author' AS author,
       raw_data ->> 'pipeline_tag' AS pipeline_tag, raw_data ->> 'library_name' AS library_name,
       CAST(raw_data ->> 'downloads' AS BIGINT) AS downloads, CAST(raw_data ->> 'likes' AS BIGINT) AS likes,
       CAST(raw_data -> 'tags' AS VARCHAR[]) AS tags,
       CASE WHEN regexp_full_match(raw_data ->> 'createdAt', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
            THEN timezone('UTC', TRY_CAST(raw_data ->> 'createdAt' AS TIMESTAMPTZ)) END AS created_at,
       CASE WHEN regexp_full_match(raw_data ->> 'lastModified', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
            THEN timezone('UTC', TRY_CAST(raw_data ->> 'lastModified' AS TIMESTAMPTZ)) END AS updated_at,
       CASE WHEN regexp_full_match(raw_data ->> '_ingested_at', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
            THEN TRY_CAST(raw_data ->> '_ingested_at' AS TIMESTAMP) END AS extracted_at,
       timezone('UTC', ingested_at) AS ingested_at, source_file
FROM model_raw
