SELECT gap_start, gap_end, gap_hours, CASE WHEN gap_hours > 48 THEN 'error' ELSE 'warn' END AS status
FROM (SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS gap_start, ingested_at AS gap_end,
             epoch_us(ingested_at - lag(ingested_at) OVER (ORDER BY ingested_at)) / 3600000000.0 AS gap_hours
      FROM (SELECT DISTINCT timezone('UTC', ingested_at) AS ingested_at FROM model_raw))
WHERE gap_start IS NOT NULL AND gap_hours > 24
