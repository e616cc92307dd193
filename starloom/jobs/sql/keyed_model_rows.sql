-- params: raw=model_raw
-- raw model rows with their modelId, ranked newest first by load time, file path and record text
SELECT raw_data, timezone('UTC', ingested_at) AS ingested_at, source_file,
       raw_data ->> 'modelId' AS model_id,
       row_number() OVER (PARTITION BY raw_data ->> 'modelId'
                          ORDER BY ingested_at DESC, source_file DESC, raw_data DESC) AS rn
FROM {{raw}}
WHERE raw_data ->> 'modelId' IS NOT NULL
