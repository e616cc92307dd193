"""Row-level column operators: values computed once, defaults for missing values and validity filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """``value`` for a ``select``, computed a single time per row however many later steps read it.

    Spark moves filters towards the source and copies what they read along,
    so a record would be parsed once for every condition on its fields.
    Conditions on exploded values stay behind them.
    """
    return F.explode(F.array(value))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the named columns with constants, keeping each column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in defaults.items()})


def keep_valid(df: DataFrame, required: list[str], minimums: Mapping[str, object] | None = None) -> DataFrame:
    """Drop rows with a NULL in a required column or a measure below its inclusive floor."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    for c, floor in (minimums or {}).items():
        cond = cond & (F.col(c) >= F.lit(floor))
    return df.where(cond)
