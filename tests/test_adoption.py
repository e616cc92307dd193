"""As-of lookups, cohorts, adoption changes, the dashboard cube, licenses and field profiles, on made-up rows."""

import datetime as dt
import random
from itertools import combinations

from pyspark.sql import functions as F

from starloom.operators.joins import as_of_join
from starloom.plans.analytics import CUBE_COLUMNS, adoption_cohorts, dashboard_cube, explain_adoption_change, license_mix
from starloom.plans.raw_audit import profile_fields


def at(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def test_as_of_join_equals_comparing_every_pair(spark):
    rng = random.Random(2)
    versions, facts = [], [(number, rng.choice(["a", "b", "c", None]), at(rng.randrange(30))) for number in range(120)]
    for key in ("a", "b", None):
        start = rng.randrange(4)
        for number in range(5):
            end = start + rng.randrange(0, 6)
            versions.append((key, f"{key}{number}", at(start), at(end) if number < 4 else None))
            start = end + rng.choice([0, 0, 2])
    expected = {
        number: next((name for other, name, start, end in versions if key is not None and other == key and start <= time and (end is None or time < end)), None)
        for number, key, time in facts
    }
    found = as_of_join(spark.createDataFrame(facts, "n int, key string, at timestamp"),
                       spark.createDataFrame(versions, "key string, name string, valid_from timestamp, valid_to timestamp"), "key", "at", ["name"]).collect()
    assert len(found) == len(facts) and {row.n: row.name for row in found} == expected


OBSERVED = "model_id string, pipeline_tag string, activity_date date, ingested_at timestamp, downloads_count long, created_at timestamp"


def observed(spark, rows):
    """Rows from (model, tag, month, day, downloads[, created month])."""
    full = [(model, tag, dt.date(2024, month, day), dt.datetime(2024, month, day, 6), downloads, dt.datetime(2023, created[0], 9) if created else None)
            for model, tag, month, day, downloads, *created in rows]
    return spark.createDataFrame(full, OBSERVED)


def test_changes_add_up(spark):
    rows = [("stays", "t", 1, 3, 5), ("stays", "t", 1, 9, 10), ("stays", "t", 2, 3, 17), ("moves", "t", 1, 3, 4), ("moves", "u", 2, 3, 6), ("joins", "t", 2, 5, 3),
            ("leaves", "t", 2, 5, 2), ("untagged", None, 4, 1, 9), ("gone", "w", 1, 1, 1)]
    found = {(row[0], row[1].month): tuple(row[2:]) for row in explain_adoption_change(observed(spark, rows)).collect()}
    assert found == {
        ("t", 2): (22, 14, 2, 5, 1, 4, 7), ("u", 2): (6, 0, 1, 6, 0, 0, 0), ("w", 2): (0, 1, 0, 0, 1, 1, 0),
        ("t", 3): (0, 22, 0, 0, 3, 22, 0), ("u", 3): (0, 6, 0, 0, 1, 6, 0),
    }
    assert all(now - before == joined - left + growth for now, before, _, joined, _, left, growth in found.values())


def test_cohorts(spark):
    rows = [("a", None, 1, 3, 5, 12), ("a", None, 1, 9, 7), ("a", None, 3, 9, 8, 11), ("b", None, 1, 9, 20, 11), ("unknown", None, 1, 9, 20)]
    found = sorted(map(tuple, adoption_cohorts(observed(spark, rows)).collect()))
    cohort = dt.date(2023, 11, 1)
    assert found == [(cohort, 2, 2, 27, 2, 1.0), (cohort, 4, 1, 8, 2, 0.5)]


def test_cube_equals_grouping_by_each_subset(spark):
    rng = random.Random(4)
    rows = [(f"m{number}", rng.choice(["text-generation", None, "x"]), rng.choice(["lib", None]), rng.choice(["Mega", "Popular"]), rng.choice(["google", "owl", None]),
             dt.date(2024, rng.choice([1, 2]), 5), at(number), rng.randrange(9), 1) for number in range(60)]
    facts = spark.createDataFrame(rows, "model_id string, pipeline_tag string, library_name string, popularity_tier string, author string, activity_date date, "
                                        "ingested_at timestamp, downloads_count long, likes_count long")
    cube = dashboard_cube(facts).cache()
    total = {row.month: row.downloads for row in cube.where("grouped_by = ''").collect()}
    assert sum(total.values()) == sum(row[7] for row in rows)
    names = {",".join(subset) for size in range(5) for subset in combinations(CUBE_COLUMNS, size)}
    assert {row.grouped_by for row in cube.select("grouped_by").distinct().collect()} == names
    sums = cube.groupBy("month", "grouped_by").agg(F.sum("downloads").alias("n")).collect()
    assert all(row.n == total[row.month] for row in sums) and len(sums) == 32
    by_tier = {(row.month.month, row.popularity_tier): (row.models, row.authors) for row in cube.where("grouped_by = 'popularity_tier'").collect()}
    for (month, tier), found in by_tier.items():
        held = [row[4] for row in rows if row[3] == tier and row[5].month == month]
        assert found == (len(held), len(set(held) - {None}))


def test_licenses(spark):
    rows = [(10, ["license:mit", "license:mit", "License:mit"]), (30, ["license:mit", "license:x "]), (60, None), (0, [None, "other"])]
    found = sorted(map(tuple, license_mix(spark.createDataFrame(rows, "downloads_count long, tags_raw array<string>")).collect()), key=str)
    assert found == sorted([("mit", 2, 40, 0.5, 0.4), ("x ", 1, 30, 0.25, 0.3), (None, 2, 60, 0.5, 0.6)], key=str)


def test_field_profile(spark):
    rows = [('{"a": 1, "A ": "x", "n": null, "new": [1, {"b": 2}]}', at(1), "f"), (' {"a": "1", "o": {"a": 1}, "t": true, "d": 1.5e300}', at(3), "f"), ('{"a": 2}', at(2), "f"),
            ("[1, 2]", at(5), "f"), ("{broken", at(4), "f"), ("{}", at(9), "f")]
    found = sorted(map(tuple, profile_fields(spark.createDataFrame(rows, "raw_data string, ingested_at timestamp, source_file string")).collect()))
    assert found == sorted([
        ("a", "number", 2, at(1), at(2)), ("a", "string", 1, at(3), at(3)), ("A ", "string", 1, at(1), at(1)), ("n", "null", 1, at(1), at(1)), ("new", "array", 1, at(1), at(1)),
        ("o", "object", 1, at(3), at(3)), ("t", "boolean", 1, at(3), at(3)), ("d", "number", 1, at(3), at(3)), ("", "malformed", 2, at(4), at(5))])
