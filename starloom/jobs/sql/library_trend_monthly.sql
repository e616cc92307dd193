WITH kept AS (SELECT *, CAST(date_trunc('month', activity_date) AS DATE) AS month FROM @tagged_observations
              QUALIFY row_number() OVER (PARTITION BY model_id, CAST(date_trunc('month', activity_date) AS DATE)
                                         ORDER BY ingested_at DESC) = 1),
g AS (SELECT library_name, month, count(*) AS models, CAST(sum(downloads_count) AS BIGINT) AS downloads
      FROM kept GROUP BY library_name, month)
SELECT library_name, month, models, downloads, downloads / sum(downloads) OVER (PARTITION BY month) AS share FROM g
