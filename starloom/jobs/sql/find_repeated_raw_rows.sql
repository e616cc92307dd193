SELECT source_file, timezone('UTC', ingested_at) AS ingested_at, raw_data, count(*) AS copies
FROM model_raw GROUP BY source_file, ingested_at, raw_data HAVING count(*) > 1
