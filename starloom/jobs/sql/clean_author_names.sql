SELECT author_raw, coalesce(nullif(trim(lower(author_raw), ' '), ''), 'Unknown') AS author_clean
FROM (SELECT DISTINCT raw_data ->> 'author' AS author_raw FROM model_raw)
