SELECT domain_group, count(*) AS models, CAST(sum(downloads_count) AS BIGINT) AS downloads,
       count(*) / (SELECT count(*) FROM @tag_models) AS model_share,
       sum(downloads_count) / (SELECT sum(downloads_count) FROM @tag_models) AS download_share
FROM @tag_models GROUP BY domain_group
