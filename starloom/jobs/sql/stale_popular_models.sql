SELECT model_id, author, popularity_tier, updated_at, days_since_update
FROM (SELECT model_id, author, popularity_tier, updated_at,
             CAST(date_diff('day', CAST(updated_at AS DATE), DATE '2024-07-15') AS INTEGER) AS days_since_update
      FROM @tag_models WHERE popularity_tier IN ('Mega', 'Popular') AND updated_at IS NOT NULL)
WHERE days_since_update > 365
