WITH kept AS (SELECT *, CAST(date_trunc('month', activity_date) AS DATE) AS month FROM @tagged_observations
              QUALIFY row_number() OVER (PARTITION BY model_id, CAST(date_trunc('month', activity_date) AS DATE)
                                         ORDER BY ingested_at DESC) = 1),
g AS (SELECT domain_group, month, count(*) AS models, CAST(sum(downloads_count) AS BIGINT) AS downloads
      FROM kept GROUP BY domain_group, month)
SELECT g.domain_group, g.month, g.models, g.downloads, p.downloads AS prev_downloads, g.downloads - p.downloads AS change
FROM g LEFT JOIN g p ON p.domain_group = g.domain_group AND p.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)
