-- every (model, load) pair's row by the staging tie rules, at or above the floor, classified as of its load
SELECT model_id, author, pipeline_tag, library_name, downloads_count, likes_count, created_at, ingested_at,
       CASE WHEN pipeline_tag IN ('text-generation', 'text-classification', 'token-classification', 'question-answering',
                                  'summarization', 'translation', 'fill-mask', 'zero-shot-classification',
                                  'sentence-similarity') THEN 'NLP'
            WHEN pipeline_tag IN ('image-classification', 'object-detection', 'image-segmentation', 'image-to-text',
                                  'text-to-image', 'depth-estimation') THEN 'Computer Vision'
            WHEN pipeline_tag IN ('automatic-speech-recognition', 'audio-classification', 'text-to-speech') THEN 'Audio'
            WHEN pipeline_tag IN ('reinforcement-learning', 'robotics') THEN 'RL & Robotics'
            WHEN pipeline_tag IN ('tabular-classification', 'tabular-regression') THEN 'Tabular'
            WHEN pipeline_tag = 'feature-extraction' THEN 'Embeddings'
            ELSE 'Other' END AS domain_group,
       CASE WHEN downloads_count >= 1000000 THEN 'Mega' WHEN downloads_count >= 100000 THEN 'Popular'
            WHEN downloads_count >= 10000 THEN 'Growing' ELSE 'Emerging' END AS popularity_tier,
       CAST(date_diff('day', CAST(created_at AS DATE), CAST(ingested_at AS DATE)) AS INTEGER) AS model_age_days,
       CASE WHEN downloads_count <> 0
            THEN ((2 * likes_count * 10000000 + downloads_count) // (2 * downloads_count)) / 10000.0 END
            AS likes_per_1k_downloads,
       CAST(ingested_at AS DATE) AS activity_date
FROM (SELECT raw_data ->> 'modelId' AS model_id, raw_data ->> 'author' AS author,
             raw_data ->> 'pipeline_tag' AS pipeline_tag, raw_data ->> 'library_name' AS library_name,
             coalesce(CAST(raw_data ->> 'downloads' AS BIGINT), 0) AS downloads_count,
             coalesce(CAST(raw_data ->> 'likes' AS BIGINT), 0) AS likes_count,
             CASE WHEN regexp_full_match(raw_data ->> 'createdAt', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
                  THEN timezone('UTC', TRY_CAST(raw_data ->> 'createdAt' AS TIMESTAMPTZ)) END AS created_at,
             timezone('UTC', ingested_at) AS ingested_at
      FROM model_raw WHERE raw_data ->> 'modelId' IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY raw_data ->> 'modelId', ingested_at
                                 ORDER BY source_file DESC, raw_data DESC) = 1)
WHERE downloads_count >= 100
