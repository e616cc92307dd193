"""Stored fact and history, tested builds and erasure, on made-up records."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.jobs import build, marts
from starloom.jobs.build import PublishedBuild, build_and_report, erase_from_stores
from starloom.plans import fact as fact_plans, history as history_plans
from starloom.plans.fact import FACT_COLUMNS, FactStore, daily_activity, full_refresh_fact
from starloom.functions import utc_literal
from starloom.plans.history import (
    HISTORY_COLUMNS, HistoryStore, dataset_store, load_dataset_history, observed_history, replay_history_by_load, snapshot_run,
)
from starloom.plans.fact import tagged_observations
from starloom.session import work_dir
from starloom.sources.store import VersionedTable

RAW = "raw_data string, ingested_at timestamp, source_file string"


def load(day, models, hour=6, file=None, **common):
    """Raw rows of one made-up load: {model id: downloads or a dict of fields}."""
    at = dt.datetime(2024, 5, day, hour)
    rows = []
    for name, given in models.items():
        fields = given if isinstance(given, dict) else {"downloads": given}
        record = {"modelId": name, "id": name, "author": name.split("/")[0], "lastModified": "2024-01-01T00:00:00Z", **common, **fields}
        rows.append((json.dumps(record), at, file or f"{day}-{hour}.json"))
    return rows


def files(path):
    return {str(file): file.stat().st_mtime_ns for file in Path(path.removeprefix("file:")).rglob("*.parquet")}


def test_colliding_key_leaves_other_days_files_alone(spark):
    rows = full_refresh_fact(spark.createDataFrame(load(1, {"a/1": 500}) + load(2, {"a/2": 600, "a/3": 700}), RAW), utc_literal("2024-06-01T00:00:00Z"))
    store = FactStore(spark, work_dir(spark, "t_days"))
    store.load(rows)
    before = files(store.table.path)
    # The late copy of a/2 keeps its key and comes in past the mark, with a row of another day.
    late = rows.where("model_id = 'a/2'").withColumns({"downloads_count": F.lit(601).cast("long"), "ingested_at": F.lit(dt.datetime(2024, 5, 2, 7))})
    new = rows.where("model_id = 'a/1'").withColumns({"activity_id": F.lit("new"), "activity_date": F.lit(dt.date(2024, 5, 9)), "ingested_at": F.lit(dt.datetime(2024, 5, 9))})
    store.load(late.unionByName(new))
    after = files(store.table.path)
    assert before.items() <= after.items()
    added = [name for name in after if name not in before and "/activity_date=" in name]
    assert added and all("activity_date=2024-05-02" in name or "activity_date=2024-05-09" in name for name in added)
    stored = {(row.model_id, str(row.activity_date)): row.downloads_count for row in store.read().collect()}
    assert stored == {("a/1", "2024-05-01"): 500, ("a/1", "2024-05-09"): 500, ("a/2", "2024-05-02"): 601, ("a/3", "2024-05-02"): 700}
    # Later rows of a replaced day join the edition that counts.
    more = rows.where("model_id = 'a/3'").withColumns({"activity_id": F.lit("more"), "activity_date": F.lit(dt.date(2024, 5, 9)), "ingested_at": F.lit(dt.datetime(2024, 5, 9, 1))})
    store.load(more)
    assert store.read().count() == 5 and store.read().columns == FACT_COLUMNS


def test_small_history_run_writes_only_changes(spark):
    day = {f"a/{number}": 500 for number in range(50)}
    store = HistoryStore(spark, work_dir(spark, "t_changes"))
    first = load(1, day)
    snapshot_run(store, spark.createDataFrame(first, RAW), "2024-05-01T06:00:00Z")
    changed = load(2, {f"a/{number}": {"downloads": 900, "lastModified": "2024-05-02T00:00:00Z"} for number in range(5)})
    snapshot_run(store, spark.createDataFrame(first + changed, RAW), "2024-05-02T06:00:00Z")
    # Five closed versions, five opened ones and the run's own row.
    assert spark.read.parquet(store.runs.version_path(2)).count() == 11
    history = store.read()
    assert history.count() == 55 and history.where("valid_to is null").count() == 50
    assert history.where("valid_to is null and downloads_count = 900").count() == 5


def test_one_pass_history_equals_a_snapshot_of_everything_at_each_load(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/model_raw.parquet")
    loads = [row[0] for row in raw.select("ingested_at").distinct().orderBy("ingested_at").collect()][::20]
    some = raw.where(F.col("ingested_at").isin(loads)).cache()
    store = HistoryStore(spark, work_dir(spark, "t_each"))
    for load_time in loads:
        snapshot_run(store, some.where(F.col("ingested_at") <= F.lit(load_time)), load_time)
    each = store.read().select(*HISTORY_COLUMNS)
    replayed = replay_history_by_load(HistoryStore(spark, work_dir(spark, "t_replay")), some).select(*HISTORY_COLUMNS)
    for at_once in (replayed, observed_history(tagged_observations(some))):
        assert each.exceptAll(at_once).count() == 0 and at_once.exceptAll(each).count() == 0


def test_dataset_history_continues_and_reruns_change_nothing(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/dataset_raw.parquet")
    whole = load_dataset_history(dataset_store(spark, work_dir(spark, "t_whole")), raw)
    path = work_dir(spark, "t_parts")
    load_dataset_history(dataset_store(spark, path), raw.where("ingested_at < '2024-03-01'"))
    parts = load_dataset_history(dataset_store(spark, path), raw)
    assert parts.exceptAll(whole).count() == 0 and whole.exceptAll(parts).count() == 0
    before = files(path)
    load_dataset_history(dataset_store(spark, path), raw)
    assert files(path) == before
    # Worked out in plain Python from the staged rows.
    versions = {}
    for row in raw.selectExpr("get_json_object(raw_data, '$.id') id", "get_json_object(raw_data, '$.lastModified') changed", "ingested_at", "source_file", "raw_data").where(
        "id is not null").orderBy("ingested_at", F.desc("source_file"), F.desc("raw_data")).dropDuplicates(["id", "ingested_at"]).orderBy("ingested_at").collect():
        try:
            changed = dt.datetime.fromisoformat(row.changed).astimezone(dt.timezone.utc).replace(tzinfo=None) if "T" in (row.changed or "") else None
        except ValueError:
            changed = None
        own = versions.setdefault(row.id, [])
        if not own or changed and changed > own[-1]:
            own.append(changed or row.ingested_at)
    assert sorted((row.dataset_id, row.valid_from) for row in whole.collect()) == sorted((name, start) for name, starts in versions.items() for start in starts)


def test_daily_activity(spark):
    stamp = "_ingested_at"
    rows = (
        load(1, {"a/1": 500, "a/2": 300}, file="f1", **{stamp: "2024-05-01T05:00:00"})
        + load(1, {"a/1": 550, "a/2": 99}, hour=20, file="f2", **{stamp: "2024-05-01T19:00:00"})
        + load(4, {"a/1": 500, "a/2": 300}, file="f1", **{stamp: "2024-05-01T05:00:00"})  # f1 loaded again
        + load(5, {"a/1": 700}, file="f3", **{stamp: "2024-05-02T05:00:00"})  # loaded late
        + load(6, {"a/3": 800}, file="f4", **{stamp: "unknown"})
        + load(7, {"a/3": 800}, file="f4", **{stamp: "unknown"})
    )
    found = daily_activity(spark.createDataFrame(rows + rows[:2], RAW)).select("model_id", "downloads_count", "ingested_at", "activity_date_key").collect()
    assert sorted(map(tuple, found)) == [
        ("a/1", 550, dt.datetime(2024, 5, 1, 19), 20240501), ("a/1", 700, dt.datetime(2024, 5, 2, 5), 20240502), ("a/3", 800, dt.datetime(2024, 5, 6, 6), 20240506)]


@pytest.fixture
def seed(spark):
    return spark.createDataFrame([("a-task", "A", "made up", True)], "pipeline_tag string, display_name string, description string, is_generative boolean")


def test_build_reports_failing_tests_and_keeps_the_tables(spark, seed):
    raw, root = spark.createDataFrame(load(1, {"a/1": 500, "a/2": 5000}), RAW), work_dir(spark, "t_build")
    report = {row.name: tuple(row) for row in build_and_report(spark, raw, seed, "2024-05-02T00:00:00Z", root, min_downloads=1000).collect()}
    assert report["fact"] == ("table", "fact", 1, "built") and report["model_history"][2] == 1
    assert report["fact.all.recency"] == ("test", "fact.all.recency", 0, "pass") and len(report) == 7 + 19
    later = {row.name: tuple(row) for row in build_and_report(spark, raw, seed, "2024-05-09T00:00:00Z", root, full_refresh=True).collect()}
    assert later["fact"][2] == 2 and later["fact.all.recency"][2:] == (1, "error")
    assert FactStore(spark, f"{root}/fact").read().count() == 2


def test_failed_build_leaves_published_tables(spark, seed):
    marts = PublishedBuild(spark, work_dir(spark, "t_published"))
    raw = spark.createDataFrame(load(1, {"a/1": 500}), RAW)
    late = {(row.published, row.failed_checks, row.live_rows) for row in marts.build(raw, seed, "2024-05-09T00:00:00Z").collect()}
    assert late == {(False, 1, None)} and marts.table("fact") is None
    assert {row.published for row in marts.build(raw, seed, "2024-05-02T00:00:00Z").collect()} == {True}
    more = spark.createDataFrame(load(1, {"a/1": 500, "a/2": 600}), RAW)
    report = {row.table_name: (row.built_rows, row.published, row.live_rows) for row in marts.build(more, seed, "2024-05-09T00:00:00Z").collect()}
    assert report["fact"] == (2, False, 1) and marts.table("fact").count() == 1


def test_erasing_stages_each_run_once(spark, tmp_path, monkeypatch):
    # Made-up records of two authors.
    for name in ("model_raw", "dataset_raw"):
        spark.createDataFrame(load(1, {"tessellate-quant/1": 500, "kept/1": 600}), RAW).write.parquet(f"{tmp_path}/{name}.parquet")
    staged = []
    for module in (build, marts, history_plans, fact_plans):
        def counted(*given, stage=module.stage_models, **named):
            staged.append(given)
            return stage(*given, **named)
        monkeypatch.setattr(module, "stage_models", counted)
    report = {row.table_name: row[1:] for row in build.erase_author(spark, str(tmp_path)).collect()}
    assert len(staged) == 2
    assert report == dict.fromkeys(["model_raw", "dataset_raw", "dim_models", "dim_authors", "fact", "model_history"], (1, 1))


def test_erased_name_may_be_escaped(spark):
    # Made-up records: one author's name is spelled with an escape, another only mentions it.
    rows = load(1, {"x/1": {"author": "gone"}, "x/2": {"author": "kept", "note": "gone"}})
    rows[0] = (rows[0][0].replace('"gone"', '"g\\u006fne"'), *rows[0][1:])
    table = VersionedTable(spark, work_dir(spark, "t_escaped"))
    raw = table.publish(spark.createDataFrame(rows, RAW))
    fact, history = FactStore(spark, work_dir(spark, "t_escaped_fact")), HistoryStore(spark, work_dir(spark, "t_escaped_history"))
    fact.load(full_refresh_fact(raw.limit(0), utc_literal("2024-05-02T00:00:00Z")))
    snapshot_run(history, raw, "2024-05-02T00:00:00Z")
    assert erase_from_stores({"model_raw": table}, fact, history, "gone").first()[1:] == (1, 1)


def test_erased_author_is_in_no_file(spark):
    # Names and authors are made up for the test.
    raw_rows = load(1, {"gone/1": 500, "kept/1": 600, "Gone/1": 700, "kept/2": {"downloads": 800, "author": "gone"}, "gone": 900})
    raw_rows += raw_rows[1:2]
    tables = {"model_raw": VersionedTable(spark, work_dir(spark, "t_erase_raw"))}
    raw = tables["model_raw"].publish(spark.createDataFrame(raw_rows, RAW))
    tables["model_raw"].publish(raw)
    fact, history = FactStore(spark, work_dir(spark, "t_erase_fact")), HistoryStore(spark, work_dir(spark, "t_erase_history"))
    fact.load(full_refresh_fact(raw, utc_literal("2024-05-02T00:00:00Z")))
    snapshot_run(history, raw, "2024-05-02T00:00:00Z")
    snapshot_run(history, raw, "2024-05-03T00:00:00Z")

    assert sorted(map(tuple, erase_from_stores(tables, fact, history, "gone").collect())) == [("fact", 3, 2), ("model_history", 3, 2), ("model_raw", 3, 3)]
    for store in (fact.table, history.runs):
        left = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").schema("model_id string, author string").parquet(f"{store.path}")
        assert {row.model_id for row in left.collect()} - {None} == {"kept/1", "Gone/1"}
    assert sorted(map(tuple, erase_from_stores(tables, fact, history, "gone").collect())) == [("fact", 0, 2), ("model_history", 0, 2), ("model_raw", 0, 3)]
    # Versions that another run wrote are never deleted.
    with pytest.raises(RuntimeError, match="older versions"):
        other = VersionedTable(spark, tables["model_raw"].path)
        other.publish(other.current())
        VersionedTable(spark, other.path).drop_older()
