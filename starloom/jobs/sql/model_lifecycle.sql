SELECT model_id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen, count(DISTINCT ingested_at) AS loads,
       max(CAST(raw_data ->> 'downloads' AS BIGINT)) AS peak_downloads,
       max(CASE WHEN rn = 1 THEN coalesce(CAST(raw_data ->> 'downloads' AS BIGINT), 0) END) AS last_downloads
FROM @keyed_model_rows GROUP BY model_id
