SELECT CAST(row_number() OVER (ORDER BY downloads DESC, pipeline_tag) AS INTEGER) AS rank, pipeline_tag, models,
       downloads, share
FROM (SELECT pipeline_tag, count(*) AS models, CAST(sum(downloads_count) AS BIGINT) AS downloads,
             sum(downloads_count) / (SELECT sum(downloads_count) FROM @tag_models) AS share
      FROM @tag_models WHERE pipeline_tag IS NOT NULL GROUP BY pipeline_tag)
QUALIFY rank <= 10
