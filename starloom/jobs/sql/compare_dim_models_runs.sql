WITH a AS (SELECT DISTINCT * FROM @build_dim_models[raw=(@first_run_raw);as_of=TIMESTAMP '2024-04-01 00:00:00']),
b AS (SELECT DISTINCT * FROM @build_dim_models)
SELECT (SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)) AS in_both,
       (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) AS only_in_a,
       (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) AS only_in_b
