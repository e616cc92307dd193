SELECT * FROM @validate_raw_counts
UNION ALL
SELECT source_file, timezone('UTC', ingested_at), CAST(NULL AS VARCHAR), 'modelId', 'missing'
FROM model_raw WHERE raw_data ->> 'modelId' IS NULL
