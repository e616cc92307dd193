"""The daily extract: pick the most-downloaded records of the listing and land them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from starloom.operators.topn import top_n
from starloom.sources.bronze import stamp_ingestion, write_bronze


def top_n_extract(listing: DataFrame, limit: int, sort: str = "downloads", tag: str | None = None) -> DataFrame:
    """The ``limit`` records with most ``sort`` (NULLs last, ties by id), optionally only those carrying ``tag``.

    Identical repeated records count once; records equal in ``sort`` and
    id are ordered by their other scalar fields, in listing order.  Adds
    ``rank`` 1..n.
    """
    src = listing.where(F.array_contains("tags", tag)) if tag is not None else listing
    scalar = (StringType, LongType, IntegerType, BooleanType, DoubleType)
    more = [f.name for f in listing.schema.fields
            if isinstance(f.dataType, scalar) and f.name not in (sort, "id")]
    return top_n(src, limit, sort, "id", descending=True, more_ties=more)


def ingest(listing: DataFrame, root: str, prefix: str, source: str, limit: int, at: str | _dt.datetime,
           tag: str | None = None) -> str:
    """Extract, stamp and land one entity's records; returns the landing folder."""
    chosen = top_n_extract(listing, limit, tag=tag).drop("rank")
    return write_bronze(stamp_ingestion(chosen, source, at), root, prefix, at)
