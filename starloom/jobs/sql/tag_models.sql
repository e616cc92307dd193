-- params: raw=model_raw; as_of=TIMESTAMP '2024-07-15 00:00:00'
SELECT s.*,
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
       CASE WHEN author IN ('meta-llama', 'google', 'microsoft', 'facebook', 'bigscience', 'EleutherAI', 'stabilityai',
                            'mistralai', 'openai', 'deepseek-ai') THEN 'Major Lab'
            WHEN author LIKE '%university%' OR author LIKE '%academic%' THEN 'Academic'
            ELSE 'Community' END AS author_type,
       CAST(date_diff('day', CAST(created_at AS DATE), CAST({{as_of}} AS DATE)) AS INTEGER) AS model_age_days,
       CASE WHEN downloads_count <> 0
            THEN ((2 * likes_count * 10000000 + downloads_count) // (2 * downloads_count)) / 10000.0 END
            AS likes_per_1k_downloads
FROM @stage_models[raw={{raw}};as_of={{as_of}}] s
