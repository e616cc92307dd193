"""Date and time helpers.  All of them assume the session time zone is UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO 8601 date-time: date, 'T', time, optional fraction, optional Z or +hh:mm / -hh:mm.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Parse ISO 8601 date-time text to a UTC timestamp; anything else gives NULL.

    The shape is checked first so that loose forms the engine would also
    accept (a bare year, a bare date) do not slip through as midnight.
    Offsets are converted to UTC.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(c))


def parse_naive_utc(col: Column | str) -> Column:
    """Parse zone-less ISO text (as written by the extract stamp) as a UTC time."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(c))


def utc_literal(value: str | _dt.datetime) -> Column:
    """A timestamp literal from ISO text such as ``2024-07-15T00:00:00Z``."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat()
    text = str(value).replace("Z", "").replace("T", " ")
    return F.to_timestamp(F.lit(text))


def to_utc_datetime(value: str | _dt.datetime) -> _dt.datetime:
    """Python form of an ISO UTC time, naive, for building partition values or paths."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            return value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    text = str(value).strip()
    if text.endswith("Z"):
        text = text[:-1]
    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return parsed


def age_days(col: Column | str, as_of: Column) -> Column:
    """Calendar days from the date of ``col`` to the date of ``as_of`` (day boundaries crossed)."""
    return F.datediff(F.to_date(as_of), F.to_date(_c(col)))


def week_start(col: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _c(col)).cast("date")


def month_start(col: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(F.to_date(_c(col)), "month")


def date_key(col: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return F.date_format(_c(col), "yyyyMMdd").cast("int")


def calendar_attributes(df: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Add the calendar columns of the date dimension for ``date_col``.

    Sunday is day 0; weeks are ISO weeks while ``year`` stays the calendar year.
    """
    d = F.col(date_col)
    dow = F.dayofweek(d) - 1
    return df.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.cast("int").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.weekofyear(d).alias("week_of_year"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"), F.year(d).cast("string")).alias("quarter_label"),
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in hours, as a double with microsecond precision."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast("double") / F.lit(3_600_000_000.0)
