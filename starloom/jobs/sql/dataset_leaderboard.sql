SELECT CAST(row_number() OVER (ORDER BY downloads DESC, author) AS INTEGER) AS rank, author, datasets, downloads,
       with_paper
FROM (SELECT author, count(*) AS datasets, CAST(sum(downloads_count) AS BIGINT) AS downloads,
             count(paper_id) AS with_paper
      FROM @latest_datasets WHERE author IS NOT NULL GROUP BY author)
QUALIFY rank <= 20
