"""Date spine and calendar dimension."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import calendar_attributes


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One ``date_day`` per day from ``start`` to ``end``, both inclusive; empty if start is after end.

    Generated with ``range`` so it is split across tasks instead of being
    numbered by one unpartitioned window.
    """
    s, e = _as_date(start), _as_date(end)
    n = max((e - s).days + 1, 0)
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, as_of, start: str = "2020-01-01") -> DataFrame:
    """Calendar from ``start`` through the run date, with its 13 attributes."""
    return calendar_attributes(date_spine(spark, start, as_of).withColumnRenamed("date_day", "full_date"))
