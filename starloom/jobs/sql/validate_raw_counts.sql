SELECT source_file, timezone('UTC', ingested_at) AS ingested_at, raw_data ->> 'modelId' AS model_id, field,
       CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'NULL' THEN 'null'
            WHEN kind NOT IN ('BIGINT', 'UBIGINT') THEN 'not_integer' ELSE 'negative' END AS problem
FROM (SELECT source_file, ingested_at, raw_data, 'downloads' AS field, json_type(raw_data -> 'downloads') AS kind,
             raw_data ->> 'downloads' AS v FROM model_raw
      UNION ALL
      SELECT source_file, ingested_at, raw_data, 'likes', json_type(raw_data -> 'likes'), raw_data ->> 'likes'
      FROM model_raw)
WHERE kind IS NULL OR kind = 'NULL' OR kind NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(v AS BIGINT) < 0
