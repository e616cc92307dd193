SELECT * FROM @backfill_fact_by_load
