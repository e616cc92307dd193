"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.functions.time import utc_literal
from starloom.plans.staging import stage_models as _stage_models
from starloom.plans.tagging import tag_models as _tag_models
from starloom.session import prepare
from starloom.sources.seed import load_seed
from starloom.sources.tables import read_table, table_path

# The nightly run's time and the boundary of the first of two incremental runs.
RUN_AS_OF = "2024-07-15T00:00:00Z"
FIRST_RUN_BEFORE = "2024-04-01T00:00:00Z"


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows over the session's task slots when the scan yields fewer partitions than slots.

    Parsing raw JSON is the costliest per-row work; a table stored as one
    large file (or one row group) would otherwise be parsed by a single
    task.  A table of many files already scans in parallel and is left as it is.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def raw_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return spread_if_narrow(read_table(spark, tables_dir, "model_raw"))


def raw_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return spread_if_narrow(read_table(spark, tables_dir, "dataset_raw"))


def task_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return load_seed(spark, table_path(tables_dir, "task_categories"))


def as_of_col(as_of: str) -> Column:
    return utc_literal(as_of)


def tagged_models(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, raw: DataFrame | None = None) -> DataFrame:
    when = as_of_col(as_of)
    src = raw if raw is not None else raw_models(spark, tables_dir)
    return _tag_models(_stage_models(src, when), when)


def first_run_raw(raw: DataFrame, before: str = FIRST_RUN_BEFORE) -> DataFrame:
    from pyspark.sql import functions as F
    return raw.where(F.col("ingested_at") < utc_literal(before))
