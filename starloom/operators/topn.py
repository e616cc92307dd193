"""Top-N selection with a deterministic order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, sort_col: str, tie_col: str, descending: bool = True,
          rank_col: str = "rank", distinct: bool = True, more_ties: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``sort_col`` (NULLs last), ties by ``tie_col`` ascending, with a 1-based rank.

    ``more_ties`` lists further columns (ascending, NULLs last) that settle
    rows still equal, so ranks never depend on row order.  Identical rows
    count once when ``distinct``.  ``orderBy().limit()`` becomes a
    ``TakeOrderedAndProject``: each task keeps only its own best ``n`` rows
    and one final task merges them, so the cost is a scan plus ``n`` rows
    per task, whatever the table size.
    """
    src = df.dropDuplicates() if distinct else df
    primary = F.col(sort_col).desc_nulls_last() if descending else F.col(sort_col).asc_nulls_last()
    order = [primary, F.col(tie_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (more_ties or [])]
    picked = src.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    # ranks over at most n rows: the window sees the already-limited set only
    return picked.withColumn(rank_col, F.row_number().over(w).cast("int")).select(rank_col, *df.columns)


def ranked_top(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """Rank rows by ``order`` and keep ranks 1..n (a global top list)."""
    picked = df.orderBy(*order).limit(n)
    return picked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: str, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """Ranks 1..n within each group by ``order`` (Spark applies a per-partition group limit first)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
