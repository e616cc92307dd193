SELECT source_file, ingested_at, extracted_at, lag_hours, rows
FROM (SELECT *, epoch_us(ingested_at - extracted_at) / 3600000000.0 AS lag_hours
      FROM (SELECT source_file, timezone('UTC', ingested_at) AS ingested_at,
                   max(CASE WHEN regexp_full_match(raw_data ->> '_ingested_at', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                            THEN TRY_CAST(raw_data ->> '_ingested_at' AS TIMESTAMP) END) AS extracted_at,
                   count(*) AS rows
            FROM (SELECT * FROM model_raw UNION ALL SELECT * FROM dataset_raw)
            GROUP BY source_file, ingested_at))
WHERE lag_hours > 24
