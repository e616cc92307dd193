"""Generated inputs checked against brute-force Python: dedup, rounding, snapshot invariants."""

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import utc_literal
from starloom.functions.numeric import div_round_half_up
from starloom.operators.dedupe import latest_per_key
from starloom.operators.history import snapshot_step

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2024, 1, 1)

rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3), st.sampled_from(["f1", "f2"]),
                          st.text(alphabet="xyz{}", max_size=3)), max_size=25)


@SETTINGS
@given(rows, st.integers(1, 5))
def test_latest_per_key_matches_brute_force_for_any_partitioning(spark, data, parts):
    df = spark.createDataFrame([(k, T0 + dt.timedelta(days=d), f, r) for k, d, f, r in data],
                               "k string, ts timestamp, f string, raw string").repartition(parts)
    got = {tuple(r) for r in latest_per_key(df, ["k"], ["ts", "f", "raw"]).collect()}
    best = {}
    for k, d, f, r in data:
        if k is None:
            continue
        cand = (T0 + dt.timedelta(days=d), f, r)
        if k not in best or cand > best[k]:
            best[k] = cand
    assert got == {(k, *v) for k, v in best.items()}


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=20),
       st.integers(0, 4))
def test_division_rounds_half_away_from_zero_exactly(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(div_round_half_up("n", "d", places)).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
            continue
        q = Fraction(n * 10**places, d)
        mag = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
        want = mag if q >= 0 else -mag
        assert (g == want) if places == 0 else (g == want / 10**places)


runs = st.lists(st.dictionaries(st.sampled_from(["m1", "m2", "m3"]),
                                st.tuples(st.integers(0, 5), st.booleans(), st.booleans()), max_size=3),
                min_size=1, max_size=4)


@SETTINGS
@given(runs)
def test_snapshot_runs_keep_one_open_version_and_never_overlap(spark, seq):
    tracked = ["model_id", "v", "updated_at"]
    latest, older = None, []
    for i, run in enumerate(seq):
        rows_ = [(m, v, (T0 + dt.timedelta(days=v)) if has_time else None, present)
                 for m, (v, has_time, present) in run.items()]
        cur = spark.createDataFrame(rows_, "model_id string, v long, updated_at timestamp, present boolean")
        as_of = utc_literal((T0 + dt.timedelta(days=10 + i)).isoformat())
        sup, nxt = snapshot_step(latest, cur, "model_id", "updated_at", as_of, tracked, present="present")
        older += sup.collect()
        latest = spark.createDataFrame(nxt.collect(), nxt.schema)
    versions = older + latest.collect()
    by_model = {}
    for v in versions:
        by_model.setdefault(v.model_id, []).append(v)
    for vs in by_model.values():
        assert sum(1 for v in vs if v.valid_to is None) <= 1
        vs.sort(key=lambda v: v.valid_from)
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
    assert len({v.scd_id for v in versions}) == len(versions)
