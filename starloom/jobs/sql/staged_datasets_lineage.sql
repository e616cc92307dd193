-- staged dataset rows with the raw file and record text kept for tie-breaking
SELECT raw_data ->> 'id' AS dataset_id, raw_data ->> 'author' AS author,
       CAST(raw_data -> 'tags' AS VARCHAR[]) AS tags_raw,
       coalesce(CAST(raw_data ->> 'downloads' AS BIGINT), 0) AS downloads_count,
       coalesce(CAST(raw_data ->> 'likes' AS BIGINT), 0) AS likes_count,
       raw_data ->> 'paperswithcode_id' AS paper_id,
       CASE WHEN regexp_full_match(raw_data ->> 'createdAt', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
            THEN timezone('UTC', TRY_CAST(raw_data ->> 'createdAt' AS TIMESTAMPTZ)) END AS created_at,
       CASE WHEN regexp_full_match(raw_data ->> 'lastModified', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
            THEN timezone('UTC', TRY_CAST(raw_data ->> 'lastModified' AS TIMESTAMPTZ)) END AS updated_at,
       timezone('UTC', ingested_at) AS ingested_at,
       TIMESTAMP '2024-07-15 00:00:00' AS _loaded_at,
       'stg_datasets' AS _model_name,
       source_file, raw_data
FROM dataset_raw WHERE raw_data ->> 'id' IS NOT NULL
