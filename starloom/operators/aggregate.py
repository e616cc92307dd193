"""Group summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import rounded_mean


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def summarize_groups(df: DataFrame, keys: Sequence[str], distinct_of: str | None = None,
                     measures: Sequence[str] = ()) -> DataFrame:
    """Per non-NULL group: exact distinct count of ``distinct_of`` and, per measure,
    its sum, mean rounded half up, minimum and maximum.

    Output columns: the keys, ``distinct_count`` and ``<m>_sum``, ``<m>_avg``,
    ``<m>_min``, ``<m>_max`` for each measure.
    """
    aggs = []
    if distinct_of:
        aggs.append(F.count_distinct(distinct_of).alias("distinct_count"))
    for m in measures:
        aggs += [
            F.sum(m).alias(f"{m}_sum"),
            rounded_mean(F.sum(m), F.count(m)).alias(f"{m}_avg"),
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
        ]
    return df.where(_not_null(keys)).groupBy(*keys).agg(*aggs)


def most_frequent(value: Column | str) -> Column:
    """Aggregate: the most common non-NULL value; ties go to the smallest value; NULL if none."""
    return F.mode(F.col(value) if isinstance(value, str) else value, True)


def most_frequent_per_key(df: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """Most common non-NULL ``value`` per non-NULL ``key`` (ties to the smallest value)."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(most_frequent(value).alias(out or value)))
