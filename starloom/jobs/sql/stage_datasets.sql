SELECT dataset_id, author, tags_raw, downloads_count, likes_count, paper_id, created_at, updated_at, ingested_at,
       _loaded_at, _model_name
FROM @staged_datasets_lineage
