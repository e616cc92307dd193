SELECT domain_group, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS models,
       CAST(sum(downloads_count) AS BIGINT) AS downloads
FROM @tag_models WHERE created_at IS NOT NULL GROUP BY ALL
