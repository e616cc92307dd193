SELECT source_file, count(DISTINCT ingested_at) AS loads, timezone('UTC', min(ingested_at)) AS first_ingested_at,
       timezone('UTC', max(ingested_at)) AS last_ingested_at
FROM (SELECT source_file, ingested_at FROM model_raw UNION ALL SELECT source_file, ingested_at FROM dataset_raw)
GROUP BY source_file HAVING count(DISTINCT ingested_at) > 1
