SELECT pipeline_tag, any_value(domain_group) AS domain_group, count(*) AS models,
       CAST(sum(downloads_count) AS BIGINT) AS downloads
FROM @tag_models
WHERE pipeline_tag IS NOT NULL AND pipeline_tag NOT IN (SELECT pipeline_tag FROM task_categories)
GROUP BY pipeline_tag
