SELECT source, newest_ingested_at, age_hours,
       CASE WHEN newest_ingested_at IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
         AS status
FROM (SELECT source, newest_ingested_at,
             epoch_us(TIMESTAMP '2024-07-15 00:00:00' - newest_ingested_at) / 3600000000.0 AS age_hours
      FROM (SELECT 'model_raw' AS source, timezone('UTC', max(ingested_at)) AS newest_ingested_at FROM model_raw
            UNION ALL
            SELECT 'dataset_raw', timezone('UTC', max(ingested_at)) FROM dataset_raw))
