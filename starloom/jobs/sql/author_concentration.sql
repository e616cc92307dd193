WITH daily AS (SELECT * FROM @tagged_observations
               QUALIFY row_number() OVER (PARTITION BY model_id, activity_date ORDER BY ingested_at DESC) = 1),
per_author AS (SELECT activity_date, author, sum(downloads_count) AS d FROM daily GROUP BY activity_date, author),
ranked AS (SELECT *, row_number() OVER (PARTITION BY activity_date, author IS NULL ORDER BY d DESC, author) AS r
           FROM per_author)
SELECT activity_date, count(author) AS authors, CAST(sum(d) AS BIGINT) AS total_downloads,
       CAST(coalesce(sum(CASE WHEN author IS NOT NULL AND r <= 10 THEN d END), 0) AS BIGINT) AS top10_downloads,
       coalesce(sum(CASE WHEN author IS NOT NULL AND r <= 10 THEN d END), 0) / sum(d) AS top10_share
FROM ranked GROUP BY activity_date
