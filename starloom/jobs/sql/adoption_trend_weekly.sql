WITH kept AS (SELECT *, CAST(date_trunc('week', activity_date) AS DATE) AS week FROM @tagged_observations
              QUALIFY row_number() OVER (PARTITION BY model_id, CAST(date_trunc('week', activity_date) AS DATE)
                                         ORDER BY ingested_at DESC) = 1),
g AS (SELECT pipeline_tag, week, count(*) AS models, CAST(sum(downloads_count) AS BIGINT) AS downloads
      FROM kept WHERE pipeline_tag IS NOT NULL GROUP BY pipeline_tag, week)
SELECT g.pipeline_tag, g.week, g.models, g.downloads, p.downloads AS prev_downloads, g.downloads - p.downloads AS change
FROM g LEFT JOIN g p ON p.pipeline_tag = g.pipeline_tag AND p.week = g.week - INTERVAL 7 DAY
