"""Curated lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

TASK_SEED_SCHEMA = StructType([
    StructField("pipeline_tag", StringType()),
    StructField("display_name", StringType()),
    StructField("description", StringType()),
    StructField("is_generative", BooleanType()),
])


def load_seed(spark: SparkSession, path: str, schema: StructType = TASK_SEED_SCHEMA, fmt: str | None = None) -> DataFrame:
    """Load a lookup with declared types: CSV with a header, or Parquet.

    Columns are cast to the declared types, so no inference pass runs and a
    badly typed value fails instead of changing the schema.
    """
    kind = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if kind == "csv":
        return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
