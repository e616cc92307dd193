"""Landing extracts as JSON Lines under date-partitioned bronze folders, and reading them back."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.functions.time import to_utc_datetime

PARTITION_COLUMNS = ["year", "month", "day"]


def stamp_ingestion(df: DataFrame, source: str, at: str | _dt.datetime) -> DataFrame:
    """Add ``_source`` and one ``_ingested_at`` shared by the whole batch, replacing existing values.

    ``_ingested_at`` is the UTC extract time as ISO text without a zone.
    """
    when = to_utc_datetime(at)
    return df.withColumns({"_ingested_at": F.lit(when.isoformat()), "_source": F.lit(source)})


def write_bronze(df: DataFrame, root: str, prefix: str, at: str | _dt.datetime) -> str:
    """Append a batch as UTF-8 JSON Lines under ``<root>/<prefix>/year=YYYY/month=MM/day=DD``.

    The day comes from the extract time ``at`` (UTC) and is written as
    zero-padded text.  NULL fields are written as JSON null so every line
    carries every field.  The write appends: earlier landings are never
    replaced, and the batch becomes visible when its job commits.
    """
    when = to_utc_datetime(at)
    path = f"{root.rstrip('/')}/{prefix.strip('/')}"
    parted = df.withColumns({
        "year": F.lit(f"{when.year:04d}"), "month": F.lit(f"{when.month:02d}"), "day": F.lit(f"{when.day:02d}"),
    })
    (parted.write.mode("append").partitionBy(*PARTITION_COLUMNS)
     .option("ignoreNullFields", False).option("encoding", "UTF-8").json(path))
    return path


def read_bronze(spark: SparkSession, path: str, fields: StructType) -> DataFrame:
    """Read landed JSON Lines with declared field types; partition values stay zero-padded text."""
    schema = StructType(list(fields.fields) + [StructField(c, StringType()) for c in PARTITION_COLUMNS])
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
