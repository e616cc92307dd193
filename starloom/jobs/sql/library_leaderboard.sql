SELECT CAST(row_number() OVER (ORDER BY downloads DESC, library_name) AS INTEGER) AS rank, library_name, models,
       downloads, share
FROM (SELECT library_name, count(*) AS models, CAST(sum(downloads_count) AS BIGINT) AS downloads,
             sum(downloads_count) / (SELECT sum(downloads_count) FROM @tag_models) AS share
      FROM @tag_models WHERE library_name IS NOT NULL GROUP BY library_name)
QUALIFY rank <= 10
