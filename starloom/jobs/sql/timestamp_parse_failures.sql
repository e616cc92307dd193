SELECT field, value, count(*) AS occurrences
FROM (SELECT 'createdAt' AS field, raw_data ->> 'createdAt' AS value FROM model_raw
      UNION ALL
      SELECT 'lastModified', raw_data ->> 'lastModified' FROM model_raw)
WHERE value IS NOT NULL
  AND NOT coalesce(regexp_full_match(value, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
                   AND TRY_CAST(value AS TIMESTAMPTZ) IS NOT NULL, false)
GROUP BY field, value
