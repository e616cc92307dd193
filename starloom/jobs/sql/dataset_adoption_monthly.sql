SELECT month, count(DISTINCT dataset_id) AS datasets, CAST(sum(downloads_count) AS BIGINT) AS downloads,
       count(paper_id) AS with_paper
FROM (SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS month FROM @stage_datasets
      QUALIFY row_number() OVER (PARTITION BY dataset_id, CAST(date_trunc('month', ingested_at) AS DATE)
                                 ORDER BY ingested_at DESC, downloads_count DESC) = 1)
GROUP BY month
