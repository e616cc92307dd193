-- the raw rows the first of two runs sees
SELECT * FROM model_raw WHERE ingested_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
