SELECT domain_group, rank, model_id, downloads_count, likes_count, likes_per_1k_downloads
FROM (SELECT domain_group, model_id, downloads_count, likes_count, likes_per_1k_downloads,
             CAST(row_number() OVER (PARTITION BY domain_group ORDER BY likes_per_1k_downloads DESC NULLS LAST, model_id)
                  AS INTEGER) AS rank
      FROM @tag_models WHERE downloads_count >= 10000)
WHERE rank <= 5
