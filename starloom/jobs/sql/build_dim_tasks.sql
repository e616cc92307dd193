SELECT md5(t.pipeline_tag) AS task_key, t.pipeline_tag, coalesce(c.display_name, t.pipeline_tag) AS task_display_name,
       t.domain_group, coalesce(c.description, 'No description') AS task_description, t.model_count, t.total_downloads,
       t.avg_downloads, t.total_likes
FROM (SELECT pipeline_tag, any_value(domain_group) AS domain_group, count(DISTINCT model_id) AS model_count,
             CAST(sum(downloads_count) AS BIGINT) AS total_downloads,
             CAST((2 * sum(downloads_count) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_downloads,
             CAST(sum(likes_count) AS BIGINT) AS total_likes
      FROM @tag_models WHERE pipeline_tag IS NOT NULL GROUP BY pipeline_tag) t
LEFT JOIN task_categories c ON c.pipeline_tag = t.pipeline_tag
