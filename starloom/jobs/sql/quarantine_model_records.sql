SELECT source_file, timezone('UTC', ingested_at) AS ingested_at, CAST(NULL AS VARCHAR) AS model_id,
       coalesce(CAST(raw_data ->> 'downloads' AS BIGINT), 0) AS downloads_count, 'missing_model_id' AS reason
FROM model_raw WHERE raw_data ->> 'modelId' IS NULL
UNION ALL
SELECT source_file, ingested_at, model_id, coalesce(CAST(raw_data ->> 'downloads' AS BIGINT), 0), 'below_floor'
FROM @keyed_model_rows
WHERE rn = 1 AND coalesce(CAST(raw_data ->> 'downloads' AS BIGINT), 0) < 100
