SELECT CAST(row_number() OVER (ORDER BY growth DESC, model_id) AS INTEGER) AS rank, model_id, author,
       first_downloads, last_downloads, growth
FROM (SELECT model_id, arg_max(author, ingested_at) AS author,
             arg_min(downloads_count, ingested_at) AS first_downloads,
             arg_max(downloads_count, ingested_at) AS last_downloads,
             arg_max(downloads_count, ingested_at) - arg_min(downloads_count, ingested_at) AS growth
      FROM @tagged_observations
      WHERE activity_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
      GROUP BY model_id HAVING count(*) >= 2)
QUALIFY rank <= 20
