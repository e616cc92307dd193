SELECT date_trunc('day', timezone('UTC', ingested_at)) AS window_start, count(*) AS rows,
       count(DISTINCT raw_data ->> 'modelId') AS models, count(DISTINCT source_file) AS files
FROM model_raw GROUP BY 1
