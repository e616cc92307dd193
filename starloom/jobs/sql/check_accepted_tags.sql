SELECT pipeline_tag, count(*) AS models
FROM @stage_models
WHERE pipeline_tag IS NOT NULL AND pipeline_tag NOT IN (
  'text-generation', 'text-classification', 'token-classification', 'question-answering', 'summarization',
  'translation', 'image-classification', 'object-detection', 'image-segmentation', 'automatic-speech-recognition',
  'audio-classification', 'text-to-image', 'image-to-text', 'sentence-similarity', 'feature-extraction', 'fill-mask',
  'zero-shot-classification', 'reinforcement-learning', 'robotics', 'tabular-classification', 'text-to-video',
  'multimodal', 'audio-text-to-text')
GROUP BY pipeline_tag
