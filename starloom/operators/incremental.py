"""Incremental loading: high-water mark, upsert, schema evolution.

State is the previous output table; each operator takes it and returns the
next one (or the rows to add), so the same logic serves batch reruns,
backfills and streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame, col: str) -> Column:
    """The target's greatest ``col`` as a scalar subquery (NULL for an empty target).

    It stays inside the plan: Spark evaluates it once, from the target's
    column alone, without a round trip through Python.
    """
    return target.select(F.max(col)).scalar()


def after_high_water_mark(source: DataFrame, target: DataFrame | None, col: str) -> DataFrame:
    """Rows of ``source`` strictly newer than the target's greatest ``col``.

    Late rows, rows equal to the mark and rows with a NULL ``col`` are
    dropped.  An absent or empty target is a first run: everything loads.
    """
    if target is None:
        return source
    mark = high_water_mark(target, col)
    return source.where(mark.isNull() | (F.col(col) > mark))


def duplicate_keys(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Key values that occur more than once, with their counts."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def require_unique(df: DataFrame, key: Sequence[str] | str, what: str = "batch") -> None:
    """Raise if ``df`` repeats a key value (checked with one aggregate, nothing collected but one row)."""
    dup = duplicate_keys(df, key).limit(1).collect()
    if dup:
        raise ValueError(f"{what} repeats key {dup[0].asDict()}")


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union by name keeping every column of both: new batch columns are NULL for old rows.

    Columns are never dropped; target columns keep their order and new
    ones follow.
    """
    merged = target.unionByName(batch, allowMissingColumns=True)
    order = list(target.columns) + [c for c in batch.columns if c not in target.columns]
    return merged.select(*order)


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Replace target rows whose key is in the batch and insert the rest.

    Target rows with no match are kept unchanged.  The batch must not
    repeat a key (see :func:`require_unique`).
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return append_new_columns(kept, batch)


def incremental_load(source: DataFrame, target: DataFrame | None, key: Sequence[str] | str, col: str,
                     full_refresh: bool = False) -> DataFrame:
    """Next state of an incrementally loaded table.

    First run, empty target or ``full_refresh``: the whole source.
    Otherwise: source rows past the high-water mark, merged into the target
    by key with new columns added.
    """
    if target is None or full_refresh:
        return source
    return upsert(target, after_high_water_mark(source, target, col), key)
