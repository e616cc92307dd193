"""Incremental, history, quality and sketch operators on small hand-built rows (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import utc_literal
from starloom.operators import quality as Q
from starloom.operators.dedupe import latest_per_key
from starloom.operators.history import flag_current, snapshot_step
from starloom.operators.incremental import after_high_water_mark, append_new_columns, require_unique, upsert
from starloom.operators.topn import top_n

T = dt.datetime


def test_high_water_mark_empty_target_loads_everything_and_equal_row_is_dropped(spark):
    src = spark.createDataFrame([(1, T(2024, 1, 1)), (2, T(2024, 1, 2)), (3, None)], "k int, ts timestamp")
    empty = src.limit(0)
    assert after_high_water_mark(src, empty, "ts").count() == 3
    target = spark.createDataFrame([(9, T(2024, 1, 1))], "k int, ts timestamp")
    assert [r.k for r in after_high_water_mark(src, target, "ts").collect()] == [2]


def test_upsert_replaces_matches_and_keeps_the_rest(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B", True), (3, "C", False)], "k int, v string, extra boolean")
    out = {r.k: (r.v, r.extra) for r in upsert(target, batch, "k").collect()}
    assert out == {1: ("a", None), 2: ("B", True), 3: ("C", False)}
    with pytest.raises(ValueError):
        require_unique(batch.union(batch), "k")


def test_append_new_columns_never_drops(spark):
    old = spark.createDataFrame([(1, "x")], "k int, a string")
    new = spark.createDataFrame([(2, "g")], "k int, gated string")
    merged = append_new_columns(old, new)
    assert merged.columns == ["k", "a", "gated"]
    assert {r.k: r.gated for r in merged.collect()} == {1: None, 2: "g"}


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame([("m", T(2024, 1, 2), "a", "{1}"), ("m", T(2024, 1, 2), "b", "{0}"),
                                ("m", None, "z", "{9}"), (None, T(2024, 1, 3), "a", "{}")],
                               "k string, ts timestamp, f string, raw string")
    rows = latest_per_key(df, ["k"], ["ts", "f", "raw"]).collect()
    assert len(rows) == 1 and rows[0].f == "b"


def _hist_rows(spark, rows):
    return spark.createDataFrame(rows, "model_id string, v long, updated_at timestamp, present boolean")


def test_snapshot_versions_close_reopen_and_never_overlap(spark):
    tracked = ["model_id", "v", "updated_at"]
    run1 = _hist_rows(spark, [("a", 1, T(2024, 1, 1), True), ("b", 1, None, True), ("c", 1, T(2024, 1, 1), True)])
    sup, latest = snapshot_step(None, run1, "model_id", "updated_at", utc_literal("2024-01-01T06:00:00Z"), tracked)
    latest = spark.createDataFrame(latest.collect(), latest.schema)
    assert sup.count() == 0
    # run 2: a advances, b changes count only, c leaves
    run2 = _hist_rows(spark, [("a", 2, T(2024, 1, 2), True), ("b", 5, None, True)])
    sup2, latest2 = snapshot_step(latest, run2, "model_id", "updated_at", utc_literal("2024-01-02T07:00:00Z"), tracked)
    s2 = {r.model_id: r for r in sup2.collect()}
    l2 = {r.model_id: r for r in latest2.collect()}
    assert s2["a"].valid_to == T(2024, 1, 2) and l2["a"].valid_from == T(2024, 1, 2) and l2["a"].valid_to is None
    assert l2["b"].v == 1 and l2["b"].valid_from == T(2024, 1, 1, 6)
    assert l2["c"].valid_to == T(2024, 1, 2, 7)
    # run 3 (changes only): c returns with an older updated_at, so it reopens at its last close
    latest2 = spark.createDataFrame(latest2.collect(), latest2.schema)
    run3 = _hist_rows(spark, [("c", 3, T(2024, 1, 1), True), ("a", 2, T(2024, 1, 2), False)])
    sup3, latest3 = snapshot_step(latest2, run3, "model_id", "updated_at", utc_literal("2024-01-03T07:00:00Z"),
                                  tracked, present="present")
    l3 = {r.model_id: r for r in latest3.collect()}
    assert l3["c"].valid_from == T(2024, 1, 2, 7) and l3["c"].valid_to is None
    assert l3["a"].valid_to == T(2024, 1, 3, 7)
    assert l3["b"].valid_to is None
    assert {r.model_id for r in sup3.collect()} == {"c"}
    flagged = {r.model_id: r for r in flag_current(latest3).collect()}
    assert flagged["b"].is_current and flagged["b"].valid_to_display == T(9999, 12, 31)


def test_quality_checks_find_planted_faults(spark):
    df = spark.createDataFrame([(1, -5, "x"), (1, 3, None), (2, None, "y")], "k int, d int, t string")
    assert Q.check_not_null(df, "d").count() == 1
    assert [r.k for r in Q.check_unique(df, "k").collect()] == [1]
    assert Q.check_range(df, "d", 0).count() == 1
    assert {r.t for r in Q.check_accepted_values(df, "t", ["x"]).collect()} == {"y"}
    parent = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in Q.check_relationships(df, "k", parent, "k").collect()] == [2]
    a = spark.createDataFrame([(1, [1, 2]), (2, None), (2, None)], "k int, arr array<int>")
    b = spark.createDataFrame([(1, [1, 2]), (3, [3])], "k int, arr array<int>")
    assert Q.compare_relations(a, b).first().asDict() == {"in_both": 1, "only_in_a": 1, "only_in_b": 1}


def test_source_freshness_thresholds(spark):
    asof = utc_literal("2024-01-03T00:00:00Z")
    mk = lambda h: spark.createDataFrame([(T(2024, 1, 3) - dt.timedelta(hours=h),)], "ingested_at timestamp")
    empty = spark.createDataFrame([], "ingested_at timestamp")
    out = Q.source_freshness({"a": mk(24), "b": mk(25), "c": mk(49), "d": empty}, "ingested_at", 24, 48, asof)
    assert {r.source: r.status for r in out.collect()} == {"a": "pass", "b": "warn", "c": "error", "d": "error"}


def test_top_n_is_deterministic_with_nulls_last(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 7), ("a", 5)], "id string, downloads long")
    got = [(r["rank"], r.id) for r in top_n(df, 3, "downloads", "id").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]


def test_fill_defaults_keeps_types_and_materialize_publishes(spark):
    import tempfile

    from starloom.operators.columns import fill_defaults, keep_valid
    from starloom.sources.store import materialize
    from starloom.session import work_dir

    df = spark.createDataFrame([(None, None, "x"), (5, 2, None)], "downloads long, likes long, id string")
    filled = fill_defaults(df, {"downloads": 0, "likes": 0})
    assert [tuple(r) for r in filled.collect()] == [(0, 0, "x"), (5, 2, None)]
    assert dict(filled.dtypes)["downloads"] == "bigint"
    assert keep_valid(filled, ["id"], {"downloads": 0}).count() == 1
    view = materialize(filled, "t_filled_view", "view")
    assert spark.table("t_filled_view").count() == view.count() == 2
    stored = materialize(filled, "t_filled", "table", root=work_dir(spark, "t_mat"))
    assert stored.count() == 2


def test_pure_fact_and_history_forms(spark, data_dir):
    from starloom.functions import utc_literal
    from starloom.jobs.context import tagged_models
    from starloom.plans.fact import fact_activity
    from starloom.plans.history import model_history

    tables = f"{data_dir}/sf0.001"
    early = tagged_models(spark, tables, "2024-04-01T00:00:00Z")
    late = tagged_models(spark, tables)
    first = fact_activity(early, utc_literal("2024-04-01T00:00:00Z"))
    both = fact_activity(late, utc_literal("2024-07-15T00:00:00Z"), existing=first)
    assert both.groupBy("activity_id").count().where("count > 1").count() == 0
    assert both.count() >= first.count()
    h1 = model_history(early, None, "2024-04-01T00:00:00Z")
    h2 = model_history(late, spark.createDataFrame(h1.collect(), h1.schema), "2024-07-15T00:00:00Z")
    assert h2.where(F.col("valid_to").isNull()).groupBy("model_id").count().where("count > 1").count() == 0
    assert h2.count() >= h1.count()


def test_group_summary_lookups_and_closing(spark):
    from starloom.operators.aggregate import most_frequent_per_key, summarize_groups
    from starloom.operators.history import close_deleted
    from starloom.operators.joins import attach_date_key, enrich_with_defaults, resolve_keys
    from starloom.sources.calendar import dim_date

    df = spark.createDataFrame([("g", "m1", 3, "b"), ("g", "m1", 4, "a"), ("g", "m2", 6, "b"), ("h", "m3", 1, None),
                                (None, "m4", 9, "z")], "grp string, m string, d long, t string")
    s = {r.grp: r for r in summarize_groups(df, ["grp"], "m", ["d"]).collect()}
    assert set(s) == {"g", "h"}
    assert (s["g"].distinct_count, s["g"].d_sum, s["g"].d_avg, s["g"].d_min, s["g"].d_max) == (2, 13, 4, 3, 6)
    assert {r.grp: r.t for r in most_frequent_per_key(df, "grp", "t").collect()} == {"g": "b", "h": None}
    dim = spark.createDataFrame([("g", "K1")], "name string, grp_key string")
    keyed = resolve_keys(df, [(dim, "name", "grp", "grp_key")])
    assert keyed.count() == df.count()
    assert {r.m: r.grp_key for r in keyed.collect()}["m3"] is None
    lookup = spark.createDataFrame([("g", "Gee")], "grp string, label string")
    labelled = {r.m: r.label for r in enrich_with_defaults(df, lookup, "grp", {"label": ("label", "grp")}).collect()}
    assert labelled["m1"] == "Gee" and labelled["m3"] == "h"
    cal = dim_date(spark, "2024-01-02", start="2024-01-01")
    ts = spark.createDataFrame([(T(2024, 1, 2, 23),), (T(2024, 1, 3, 1),)], "ts timestamp")
    assert sorted([r.activity_date_key for r in attach_date_key(ts, "ts", cal).collect()], key=str) == [20240102, None]
    hist = spark.createDataFrame([("a", None), ("b", None), ("c", T(2024, 1, 1))], "model_id string, valid_to timestamp")
    now = spark.createDataFrame([("a",)], "model_id string")
    closed = {r.model_id: r.valid_to for r in close_deleted(hist, now, "model_id", utc_literal("2024-02-01T00:00:00Z")).collect()}
    assert closed == {"a": None, "b": T(2024, 2, 1), "c": T(2024, 1, 1)}


def test_previous_value_crosses_ranges(spark):
    from starloom.operators.ordered import with_previous

    values = [n * n for n in range(500)]
    rows = spark.createDataFrame([(v, f"r{v}") for v in reversed(values)] + [(None, "none")], "at long, label string")
    got = {r.at: (r.before, r.label) for r in with_previous(rows.repartition(5), "at", "before").collect()}
    assert got == {v: (earlier, f"r{v}") for earlier, v in zip([None, *values], values)}
    assert with_previous(rows.where("false"), "at", "before").count() == 0


def test_churn_of_hand_worked_loads(spark):
    """Made-up loads: a second load without a and with c, then one row without a model id, then c again."""
    import datetime as dt

    from starloom.plans.raw_audit import extract_churn

    loads = [["a", "b", "b"], ["b", "c"], [None], ["c"]]
    rows = [('{"modelId": "%s"}' % model if model else "{}", dt.datetime(2024, 1, 1 + day), "f") for day, load in enumerate(loads) for model in load]
    raw = spark.createDataFrame(rows, "raw_data string, ingested_at timestamp, source_file string")
    got = [tuple(r)[1:] for r in extract_churn(raw).orderBy("ingested_at").collect()]
    assert got == [(2, 2, 0, 0), (2, 1, 1, 1), (0, 0, 2, 0), (1, 1, 0, 0)]
