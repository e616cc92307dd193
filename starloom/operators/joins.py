"""Lookups against dimensions and curated tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resolve_keys(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Attach surrogate keys by natural key with left joins.

    Each lookup is ``(dimension, dim_natural_col, df_natural_col, key_col)``.
    Rows whose natural key is NULL or unmatched keep a NULL key, and the
    row count never changes provided each dimension is unique on its
    natural key.
    """
    out = df
    for i, (dim, dim_col, df_col, key_col) in enumerate(lookups):
        alias = f"__nk{i}"
        right = dim.select(F.col(dim_col).alias(alias), F.col(key_col).alias(f"__k{i}"))
        out = (out.join(right, out[df_col] == right[alias], "left")
               .drop(alias).withColumnRenamed(f"__k{i}", key_col))
    return out


def enrich_with_defaults(df: DataFrame, lookup: DataFrame, on: str, attributes: Mapping[str, tuple[str, Column | str]]) -> DataFrame:
    """Add lookup attributes by a left join, falling back per attribute.

    ``attributes`` maps an output name to ``(lookup_column, fallback)`` where
    the fallback is a column of ``df`` or a literal column.  Adaptive
    execution broadcasts the lookup when its measured size allows.
    """
    right = lookup.select(F.col(on).alias("__on"), *[F.col(src).alias(f"__a_{name}") for name, (src, _) in attributes.items()])
    joined = df.join(right, df[on] == right["__on"], "left")
    for name, (_, fallback) in attributes.items():
        fb = F.col(fallback) if isinstance(fallback, str) else fallback
        joined = joined.withColumn(name, F.coalesce(F.col(f"__a_{name}"), fb))
    return joined.drop("__on", *[f"__a_{n}" for n in attributes])


def attach_date_key(df: DataFrame, ts: str, calendar: DataFrame, out: str = "activity_date_key") -> DataFrame:
    """Join a timestamp's date to the calendar; a date outside it gives a NULL key.
    """
    cal = calendar.select(F.col("full_date").alias("__d"), F.col("date_key").alias(out))
    return df.join(cal, F.to_date(F.col(ts)) == cal["__d"], "left").drop("__d")


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, at: str, carried: Sequence[str],
               valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Each fact with the ``carried`` columns of the version valid at its time ``at``, NULL where none was.

    Versions of a key must not overlap; a NULL ``valid_to`` is an open end.
    A range join would compare every fact with every version of its key.
    Here facts and versions are sorted together by key and time, and each
    fact takes the version that started last before it.
    """
    lasting = versions.where(F.col(valid_to).isNull() | (F.col(valid_to) > F.col(valid_from)))
    version = F.struct(*carried, F.col(valid_to).alias("__end"))
    started = lasting.select(F.col(key).alias("__key"), F.col(valid_from).alias("__time"), version.alias("__version"))
    timed = facts.select(F.col(key).alias("__key"), F.col(at).alias("__time"), F.struct(*facts.columns).alias("__fact"))
    # Facts without key have no version; their times spread them over the tasks.
    spread = F.when(F.col("__key").isNull(), F.hash("__time"))
    order = Window.partitionBy("__key", spread).orderBy("__time", F.col("__fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = started.unionByName(timed, allowMissingColumns=True).withColumn("__last", F.last("__version", ignorenulls=True).over(order))
    valid = F.col("__key").isNotNull() & (F.col("__last.__end").isNull() | (F.col("__last.__end") > F.col("__time")))
    return placed.where("__fact is not null").select("__fact.*", *[F.when(valid, F.col(f"__last.{c}")).alias(c) for c in carried])
