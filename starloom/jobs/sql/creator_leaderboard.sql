SELECT CAST(row_number() OVER (ORDER BY downloads DESC, author) AS INTEGER) AS rank, author, author_type, models,
       downloads, share
FROM (SELECT author, any_value(author_type) AS author_type, count(*) AS models,
             CAST(sum(downloads_count) AS BIGINT) AS downloads,
             sum(downloads_count) / (SELECT sum(downloads_count) FROM @tag_models) AS share
      FROM @tag_models WHERE author IS NOT NULL GROUP BY author)
QUALIFY rank <= 20
