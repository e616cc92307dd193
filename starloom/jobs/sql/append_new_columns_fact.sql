WITH run1 AS (SELECT activity_id, ingested_at
              FROM @full_refresh_fact[raw=(@first_run_raw);as_of=TIMESTAMP '2024-04-01 00:00:00']),
kept AS (SELECT model_id, ingested_at, raw_data ->> 'gated' AS gated FROM @keyed_model_rows WHERE rn = 1),
run2 AS (SELECT f.activity_id, f.ingested_at, k.gated
         FROM @full_refresh_fact f JOIN kept k ON k.model_id = f.model_id AND k.ingested_at = f.ingested_at)
SELECT activity_id, ingested_at, CAST(NULL AS VARCHAR) AS gated FROM run1
UNION ALL
SELECT activity_id, ingested_at, gated FROM run2 WHERE ingested_at > (SELECT max(ingested_at) FROM run1)
