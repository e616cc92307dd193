"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import (
    age_days, calendar_attributes, clean_string, parse_timestamp, safe_ratio, surrogate_key, utc_literal,
)
from starloom.functions.numeric import rounded_mean
from starloom.sources.calendar import date_spine


def test_surrogate_key_joins_with_dash_and_propagates_null(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert keys[0] == keys[1] == "7b193b3d33184464106f41ddf733783b"
    assert keys[2] is None
    one = spark.createDataFrame([("google/alpha",)], "m string").select(surrogate_key("m")).first()[0]
    assert one == "83f9ed2a7d59b6fd3cb0f1c9ca69231d"


def test_clean_string(spark):
    df = spark.createDataFrame([(" MiXed ",), ("  ",), (None,), ("\tTab ",), ("ÉCOLE",)], "s string")
    got = [r[0] for r in df.select(clean_string("s")).collect()]
    assert got == ["mixed", "Unknown", "Unknown", "\ttab", "école"]


def test_parse_timestamp_offsets_and_junk(spark):
    df = spark.createDataFrame([("2022-03-02T23:29:04+02:00",), ("2024-01-01T00:00:00.123Z",), ("junk",), ("",),
                                ("31/12/2023",), ("0000-00-00",), ("2024",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2022, 3, 2, 21, 29, 4)
    assert got[1] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert got[2:] == [None] * 6


def test_age_counts_day_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59),)], "t timestamp")
    assert df.select(age_days("t", utc_literal("2024-01-02T00:01:00Z"))).first()[0] == 1


def test_safe_ratio_rounds_half_up_and_handles_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 3), (25, 1000000), (1, 200000000), (3, 80000000)], "n long, d long")
    got = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    assert got == [None, 333.3333, 0.025, 0.0, 0.0]
    half = spark.createDataFrame([(1, 20000000)], "n long, d long").select(safe_ratio("n", "d")).first()[0]
    assert half == 0.0001  # 0.00005 rounds up
    mean = spark.createDataFrame([(1100001, 2), (-3, 2)], "s long, c long").select(rounded_mean(F.col("s"), F.col("c")))
    assert [r[0] for r in mean.collect()] == [550001, -2]


def test_calendar_iso_weeks_and_sunday_zero(spark):
    days = date_spine(spark, "2021-01-01", "2021-01-01").union(date_spine(spark, "2024-12-30", "2024-12-30"))
    cal = calendar_attributes(days.withColumnRenamed("date_day", "full_date")).orderBy("full_date").collect()
    assert (cal[0].week_of_year, cal[0].year) == (53, 2021)
    assert (cal[1].week_of_year, cal[1].year) == (1, 2024)
    sunday = calendar_attributes(date_spine(spark, "2024-01-07", "2024-01-07").withColumnRenamed("date_day", "full_date")).first()
    assert (sunday.date_key, sunday.day_of_week, sunday.day_name_short, sunday.is_weekday, sunday.quarter_label) == \
        (20240107, 0, "Sun", False, "Q1-2024")


def test_date_spine_inclusive_and_empty_when_reversed(spark):
    assert date_spine(spark, "2020-02-28", "2020-03-01").count() == 3
    assert date_spine(spark, "2020-03-01", "2020-02-28").count() == 0
