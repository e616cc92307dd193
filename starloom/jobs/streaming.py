"""Streaming jobs over the raw model feed, each run until the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.context import RUN_AS_OF, as_of_col
from starloom.session import prepare, work_dir
from starloom.streaming import jobs as S


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return S.raw_stream(spark, tables_dir, "model_raw.parquet")


def stream_models_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity fact maintained continuously from the raw feed."""
    root = work_dir(spark, "stream_fact")
    return S.stream_models_to_fact(spark, _source(spark, tables_dir), f"{root}/fact", f"{root}/checkpoint")


def stream_latest_models(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Each model's newest record, maintained continuously, with the download floor."""
    root = work_dir(spark, "stream_latest")
    return S.stream_latest_models(spark, _source(spark, tables_dir), f"{root}/latest", f"{root}/checkpoint",
                                  as_of_col(as_of))


def stream_daily_load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct models and files landed per UTC day, from the streaming feed."""
    root = work_dir(spark, "stream_daily")
    return S.stream_daily_load_stats(spark, _source(spark, tables_dir), f"{root}/pairs", f"{root}/checkpoint")


def stream_freshness_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between loads over the warning and error thresholds, from the streaming feed."""
    root = work_dir(spark, "stream_gaps")
    return S.stream_freshness_gaps(spark, _source(spark, tables_dir), f"{root}/loads", f"{root}/checkpoint")


def stream_validate_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine contents after validating the streaming feed (clean rows go to a separate sink)."""
    root = work_dir(spark, "stream_validate")
    quarantine, _ = S.stream_validate_raw(spark, _source(spark, tables_dir), f"{root}/quarantine", f"{root}/passed",
                                          f"{root}/checkpoint")
    return quarantine
