SELECT id, downloads, description, '2024-07-01T05:40:00' AS _ingested_at, 'hub_api_datasets' AS _source,
       '2024' AS year, '07' AS month, '01' AS day
FROM @extract_top_datasets
