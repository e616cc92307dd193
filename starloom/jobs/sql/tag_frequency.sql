SELECT tag, count(*) AS models, CAST(sum(downloads_count) AS BIGINT) AS downloads
FROM (SELECT DISTINCT model_id, downloads_count, unnest(tags_raw) AS tag FROM @tag_models)
WHERE tag IS NOT NULL GROUP BY tag
