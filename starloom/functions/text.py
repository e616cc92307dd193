"""Reusable text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_string(col: Column | str, default: str = "Unknown") -> Column:
    """Lower-case, strip leading and trailing spaces, and map empty or NULL to ``default``.

    Only the space character U+0020 is trimmed (``trim`` with an explicit
    space), so tabs and other white space stay part of the value.  The
    default keeps its own case.
    """
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.trim(F.lower(c), F.lit(" "))
    return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit(default))
