"""Hand-worked cases over two made-up loads: classification, dimensions, the incremental fact and history.

All records below are invented for the test.  Load 1 lands 2024-01-01 06:00 and load 2 2024-01-02
06:00; each run's time is an hour after its load.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starloom.functions import utc_literal
from starloom.plans.dimensions import dim_authors, dim_tasks
from starloom.plans.fact import FactStore, full_refresh_fact
from starloom.plans.history import HistoryStore, snapshot_run
from starloom.plans.staging import stage_models
from starloom.plans.tagging import tag_models
from starloom.session import work_dir

T = dt.datetime
L1, L2 = T(2024, 1, 1, 6), T(2024, 1, 2, 6)
RUN1, RUN2 = "2024-01-01T07:00:00Z", "2024-01-02T07:00:00Z"
ABSENT = object()


def record(model_id, author, tag, downloads, likes, *, created="2023-12-31T23:59:00Z",
           modified="2024-01-01T00:00:00Z", library="transformers"):
    rec = {"id": model_id, "modelId": model_id, "author": author, "pipeline_tag": tag, "downloads": downloads,
           "likes": likes, "createdAt": created, "lastModified": modified, "library_name": library}
    return json.dumps({k: v for k, v in rec.items() if v is not ABSENT})


ROWS = [
    (record("google/alpha", "google", "text-generation", 999999, 10), L1),
    (record("google/alpha", "google", "text-generation", 1000000, 25, modified="2024-01-02T00:00:00Z"), L2),
    (record("google/beta", "google", "fill-mask", 10000, 1), L1),
    (record("google/beta", "google", "fill-mask", 100001, 1), L2),
    (record("solo/gamma", "solo", "robotics", 500, 0), L1),
    (record("solo/gamma", "solo", "robotics", 99, 0), L2),
    (record("x-university/delta", "x-university", ABSENT, 100, ABSENT, created="junk", library=ABSENT), L2),
    (record("Y-University/eps", "Y-University", "text-to-speech", 3000, 1), L2),
    (record("zeta", ABSENT, "text-to-video", 200, 3), L2),
    (json.dumps({"id": "orphan", "author": "nobody", "pipeline_tag": "translation", "downloads": 5000, "likes": 1}), L2),
    (record("solo/eta", "solo", "translation", ABSENT, 1), L2),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(r, t, f"bronze/models/year=2024/month=01/day={t.day:02d}/models.json") for r, t in ROWS]
    return spark.createDataFrame(rows, "raw_data string, ingested_at timestamp, source_file string")


def tagged_at(raw, before, run):
    when = utc_literal(run)
    return tag_models(stage_models(raw.where(F.col("ingested_at") <= F.lit(before)), when), when)


def test_classification_after_both_loads(raw):
    got = {r.model_id: r for r in tagged_at(raw, L2, RUN2).collect()}
    assert set(got) == {"google/alpha", "google/beta", "x-university/delta", "Y-University/eps", "zeta"}
    expect = {
        "google/alpha": ("NLP", "Mega", "Major Lab", 2, 0.025),
        "google/beta": ("NLP", "Popular", "Major Lab", 2, 0.01),
        "x-university/delta": ("Other", "Emerging", "Academic", None, 0.0),
        "Y-University/eps": ("Audio", "Emerging", "Community", 2, 0.3333),
        "zeta": ("Other", "Emerging", "Community", 2, 15.0),
    }
    for model, values in expect.items():
        r = got[model]
        assert (r.domain_group, r.popularity_tier, r.author_type, r.model_age_days, r.likes_per_1k_downloads) == values


def test_dimensions(spark, raw):
    tagged = tagged_at(raw, L2, RUN2)
    authors = {r.author_name: r for r in dim_authors(tagged).collect()}
    assert set(authors) == {"google", "x-university", "Y-University"}
    g = authors["google"]
    assert (g.total_models, g.total_downloads, g.avg_downloads_per_model, g.primary_task, g.author_tier) == \
        (2, 1100001, 550001, "fill-mask", "Tier 3 - Growing")
    assert (authors["x-university"].primary_task, authors["x-university"].primary_library) == ("Unknown", "Unknown")
    seed = spark.createDataFrame([("text-generation", "Open Text Writing", "Writes text", True)],
                                 "pipeline_tag string, display_name string, description string, is_generative boolean")
    tasks = {r.pipeline_tag: r for r in dim_tasks(tagged, seed).collect()}
    assert len(tasks) == 4
    assert tasks["text-generation"].task_display_name == "Open Text Writing"
    assert all(t.task_description == "No description" for k, t in tasks.items() if k != "text-generation")


def test_incremental_fact_over_two_loads(spark, raw):
    store = FactStore(spark, work_dir(spark, "t_edge_fact"))
    store.load(full_refresh_fact(raw.where(F.col("ingested_at") <= F.lit(L1)), utc_literal(RUN1)))
    assert store.read().count() == 3
    second = full_refresh_fact(raw, utc_literal(RUN2))
    store.load(second)
    fact = store.read()
    assert fact.count() == 8
    store.load(second)
    assert store.read().count() == 8  # a rerun adds nothing
    assert second.count() == 5  # a full refresh keeps only latest rows
    rows = {(r.model_id, r.ingested_at): r for r in fact.collect()}
    alpha = rows[("google/alpha", L2)]
    assert alpha.model_key == "83f9ed2a7d59b6fd3cb0f1c9ca69231d"
    assert alpha.activity_id == "c394d3455ae206d7005e8dcf89912a4c"
    assert rows[("zeta", L2)].author_key is None
    assert rows[("x-university/delta", L2)].task_key is None


def test_history_over_two_runs(spark, raw):
    store = HistoryStore(spark, work_dir(spark, "t_edge_hist"))
    snapshot_run(store, raw.where(F.col("ingested_at") <= F.lit(L1)), RUN1)
    snapshot_run(store, raw, RUN2)
    hist = store.read().collect()
    assert len(hist) == 7 and sum(1 for r in hist if r.valid_to is None) == 5
    got = sorted((r.model_id, r.downloads_count, r.valid_from, r.valid_to) for r in hist)
    assert got == sorted([
        ("google/alpha", 999999, T(2024, 1, 1), T(2024, 1, 2)),
        ("google/alpha", 1000000, T(2024, 1, 2), None),
        ("google/beta", 10000, T(2024, 1, 1), None),
        ("solo/gamma", 500, T(2024, 1, 1), T(2024, 1, 2, 7)),
        ("x-university/delta", 100, T(2024, 1, 1), None),
        ("Y-University/eps", 3000, T(2024, 1, 1), None),
        ("zeta", 200, T(2024, 1, 1), None),
    ])


def test_fact_store_starts_from_a_run_without_rows(spark):
    from starloom.plans.fact import FACT_SCHEMA, FactStore

    store = FactStore(spark, work_dir(spark, "t_empty_fact"))
    store.load(spark.createDataFrame([], FACT_SCHEMA))
    assert store.read().count() == 0
    at = dt.datetime(2024, 1, 2, 6)
    row = {"activity_id": "a", "model_id": "m", "activity_date": at.date(), "ingested_at": at}
    store.load(spark.createDataFrame([row], FACT_SCHEMA))
    assert [r.activity_id for r in store.read().collect()] == ["a"]


def test_column_added_by_one_run_stays_after_a_plain_run(spark):
    from starloom.plans.fact import FACT_SCHEMA, FactStore

    store = FactStore(spark, work_dir(spark, "t_added_column"))
    for day, key in enumerate("abc", 1):
        at = dt.datetime(2024, 1, day, 6)
        rows = spark.createDataFrame([{"activity_id": key, "activity_date": at.date(), "ingested_at": at}], FACT_SCHEMA)
        store.load(rows.withColumn("gated", F.lit("manual")) if key == "b" else rows)
    assert {r.activity_id: r.gated for r in store.read().collect()} == {"a": None, "b": "manual", "c": None}
