"""Pipeline properties on the catalog tables: replays equal their single-pass forms, reruns add nothing."""

from pyspark.sql import functions as F

from starloom.jobs import marts
from starloom.jobs.context import raw_models
from starloom.plans.fact import FACT_COLUMNS, FactStore, fact_observations, full_refresh_fact, replay_fact_by_load
from starloom.functions import utc_literal
from starloom.session import work_dir


def _loads(raw, n):
    return [r[0] for r in raw.select("ingested_at").distinct().orderBy("ingested_at").limit(n).collect()]


def test_fact_replay_equals_single_pass_observations(spark, data_dir):
    raw = raw_models(spark, f"{data_dir}/odd")
    loads = _loads(raw, 6)
    replayed = replay_fact_by_load(spark, raw, FactStore(spark, work_dir(spark, "t_fact")), loads).select(*FACT_COLUMNS)
    single = fact_observations(raw.where(F.col("ingested_at") <= F.lit(loads[-1]))).select(*FACT_COLUMNS)
    assert replayed.exceptAll(single).count() == 0 and single.exceptAll(replayed).count() == 0


def test_incremental_rerun_adds_nothing(spark, data_dir):
    raw = raw_models(spark, f"{data_dir}/sf0.001")
    store = FactStore(spark, work_dir(spark, "t_rerun"))
    rows = full_refresh_fact(raw, utc_literal("2024-07-15T00:00:00Z"))
    store.load(rows)
    first = store.read().count()
    store.load(rows)
    assert store.read().count() == first == rows.count()


def test_two_run_fact_keys_unique_and_schema_evolves(spark, data_dir):
    fact = marts.load_fact_activity(spark, f"{data_dir}/sf0.001")
    assert fact.groupBy("activity_id").count().where("count > 1").count() == 0
    evolved = marts.append_new_columns_fact(spark, f"{data_dir}/sf0.001")
    assert evolved.count() == fact.count()
    assert evolved.where(F.col("ingested_at") < F.lit("2024-04-01").cast("timestamp")).where(
        F.col("gated").isNotNull()).count() == 0


def test_history_replay_resumes_where_it_stopped(spark, data_dir):
    from starloom.plans.history import HISTORY_COLUMNS, HistoryStore, replay_history_by_load

    raw = raw_models(spark, f"{data_dir}/odd")
    loads = _loads(raw, 8)
    path = work_dir(spark, "t_resume")
    replay_history_by_load(HistoryStore(spark, path), raw, loads[:4])
    resumed_store = HistoryStore(spark, path)
    done = resumed_store.last_run_time()
    assert done == loads[3]
    resumed = replay_history_by_load(resumed_store, raw, [t for t in loads if t > done]).select(*HISTORY_COLUMNS)
    fresh = replay_history_by_load(HistoryStore(spark, work_dir(spark, "t_fresh")), raw, loads).select(*HISTORY_COLUMNS)
    assert resumed.exceptAll(fresh).count() == 0 and fresh.exceptAll(resumed).count() == 0


def test_history_versions_never_overlap_and_one_open_per_model(spark, data_dir):
    from pyspark.sql import Window

    from starloom.plans.history import HistoryStore, replay_history_by_load

    raw = raw_models(spark, f"{data_dir}/odd")
    hist = replay_history_by_load(HistoryStore(spark, work_dir(spark, "t_overlap")), raw, _loads(raw, 12))
    assert hist.where(F.col("valid_to").isNull()).groupBy("model_id").count().where("count > 1").count() == 0
    w = Window.partitionBy("model_id").orderBy("valid_from")
    nxt = hist.withColumn("next_from", F.lead("valid_from").over(w)).where(F.col("next_from").isNotNull())
    assert nxt.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("next_from"))).count() == 0
    assert hist.groupBy("scd_id").count().where("count > 1").count() == 0


def test_landing_appends_and_returns_only_its_batch(spark, data_dir):
    from starloom.jobs import ingest

    tables = f"{data_dir}/sf0.001"
    root = work_dir(spark, "t_landing")
    first = ingest.land_model_extract(spark, tables, at="2024-07-01T05:40:00Z", root=root).count()
    second = ingest.land_model_extract(spark, tables, at="2024-07-02T05:40:00Z", root=root)
    assert second.count() == first and {r.day for r in second.collect()} == {"02"}
    everything = spark.read.json(f"{root}/bronze/models")
    assert everything.count() == 2 * first  # the earlier landing is still there
    lines = spark.read.text(f"{root}/bronze/models")
    assert lines.where(F.col("value").contains('"library_name":null')).count() > 0  # NULL fields kept as null


def test_nightly_build_into_one_warehouse_twice(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    root = work_dir(spark, "t_warehouse")
    first = {r.table_name: r.rows for r in marts.build_star_schema(spark, tables, root=root).collect()}
    again = {r.table_name: r.rows for r in marts.build_star_schema(spark, tables, root=root).collect()}
    assert set(first) == {"task_categories", "stg_models", "stg_datasets", "models_tagged", "model_history",
                          "dim_authors", "dim_tasks", "dim_models", "dim_date", "fact_model_activity"}
    assert again == first  # same input: the fact adds nothing and the history opens no version


def test_quarantine_and_staging_split_the_kept_rows(spark, data_dir):
    from starloom.jobs import staging

    tables = f"{data_dir}/odd"
    staged = staging.stage_models(spark, tables).select("model_id", "ingested_at", "source_file")
    rejected = staging.quarantine_model_records(spark, tables)
    below = rejected.where(F.col("reason") == "below_floor").select("model_id", "ingested_at", "source_file")
    assert staged.join(below, ["model_id"], "inner").count() == 0
    lifecycle_models = raw_models(spark, tables).select(
        F.get_json_object("raw_data", "$.modelId").alias("m")).where("m is not null").distinct().count()
    assert staged.count() + below.count() == lifecycle_models
    assert rejected.where(F.col("reason") == "missing_model_id").count() == raw_models(spark, tables).where(
        F.get_json_object("raw_data", "$.modelId").isNull()).count()
