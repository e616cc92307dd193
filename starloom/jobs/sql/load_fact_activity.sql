WITH run1 AS (SELECT * FROM @full_refresh_fact[raw=(@first_run_raw);as_of=TIMESTAMP '2024-04-01 00:00:00']),
run2 AS (SELECT * FROM @full_refresh_fact)
SELECT * FROM run1
UNION ALL
SELECT * FROM run2 WHERE ingested_at > (SELECT max(ingested_at) FROM run1)
