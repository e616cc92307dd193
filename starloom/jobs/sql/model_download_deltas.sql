SELECT model_id, ingested_at, downloads_count,
       lag(ingested_at) OVER w AS prev_ingested_at, lag(downloads_count) OVER w AS prev_downloads,
       downloads_count - lag(downloads_count) OVER w AS delta
FROM @tagged_observations
WINDOW w AS (PARTITION BY model_id ORDER BY ingested_at)
