"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the greatest row per key by ``order_by`` (all descending, NULLs ranking last).

    Rows whose key is NULL in any key column are dropped.  The winner is the
    ``max`` of one struct that starts with the ordering columns and goes on
    with the others, so every value is shuffled once and the remaining
    columns settle ties.  The aggregate has a partial step before the
    shuffle and keeps one row per key, however many rows a key has.  Types
    without an order (maps, variants) cannot be part of such a struct; their
    rows are picked by ``max_by`` over the ordering columns alone.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropna(subset=keys).dropDuplicates(keys)
    named = df.dropna(subset=keys)
    first = [c if isinstance(c, str) else c.alias(f"__order{i}") for i, c in enumerate(order_by)]
    rest = [c for c in others if c not in [o for o in order_by if isinstance(o, str)]]
    unordered = any(kind in df.schema[c].dataType.simpleString() for c in rest for kind in ("map<", "variant"))
    if unordered:
        winner = F.max_by(F.struct(*others), F.struct(*first))
    else:
        winner = F.max(F.struct(*first, *rest))
    picked = named.groupBy(*keys).agg(winner.alias("__row"))
    return picked.select(*[F.col(k) if k in keys else F.col(f"__row.{k}").alias(k) for k in df.columns])
