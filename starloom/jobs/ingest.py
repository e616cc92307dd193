"""Ingestion jobs: select the daily extract from the listing and land it in bronze folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starloom import rules
from starloom.plans.extract import ingest, top_n_extract
from starloom.session import prepare, work_dir
from starloom.functions.time import to_utc_datetime
from starloom.sources.bronze import read_bronze
from starloom.sources.tables import read_table

EXTRACT_AT = "2024-07-01T05:40:00Z"
MODEL_PREFIX = "bronze/models"
DATASET_PREFIX = "bronze/datasets"


def _listing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)


def extract_top_models(spark: SparkSession, tables_dir: str, n: int = rules.MODEL_EXTRACT_SIZE) -> DataFrame:
    """The most-downloaded models of the listing, as the daily extract requests them."""
    return top_n_extract(_listing(spark, tables_dir, "hub_models"), n)


def extract_top_models_for_tag(spark: SparkSession, tables_dir: str, tag: str = "text-generation",
                               n: int = rules.MODEL_EXTRACT_SIZE) -> DataFrame:
    """The most-downloaded models carrying one tag."""
    picked = top_n_extract(_listing(spark, tables_dir, "hub_models"), n, tag=tag)
    return picked.select("rank", "id", "downloads", "pipeline_tag", "tags")


def extract_top_datasets(spark: SparkSession, tables_dir: str, n: int = rules.DATASET_EXTRACT_SIZE) -> DataFrame:
    """The most-downloaded datasets of the listing."""
    return top_n_extract(_listing(spark, tables_dir, "hub_datasets"), n)


def _landed_fields(extra: list[str]) -> StructType:
    fields = [StructField("id", StringType()), StructField("downloads", LongType())]
    fields += [StructField(c, StringType()) for c in extra]
    fields += [StructField("_ingested_at", StringType()), StructField("_source", StringType())]
    return StructType(fields)


def _this_batch(landed: DataFrame, at: str) -> DataFrame:
    """The lines of the batch stamped ``at``: its day folder, and its extract stamp within that day."""
    when = to_utc_datetime(at)
    return landed.where((F.col("year") == f"{when.year:04d}") & (F.col("month") == f"{when.month:02d}") &
                        (F.col("day") == f"{when.day:02d}") & (F.col("_ingested_at") == when.isoformat()))


def land_model_extract(spark: SparkSession, tables_dir: str, at: str = EXTRACT_AT,
                       n: int = rules.MODEL_EXTRACT_SIZE, root: str | None = None) -> DataFrame:
    """Stamp and land the model extract below ``root`` (a fresh folder if not given).

    Landing appends, so earlier landings under the same root stay; the
    result is this batch's lines read back from the landed files.
    """
    root = root or work_dir(spark, "landing")
    path = ingest(_listing(spark, tables_dir, "hub_models"), root, MODEL_PREFIX, rules.MODEL_SOURCE_LABEL, n, at)
    return _this_batch(read_bronze(spark, path, _landed_fields([])), at).select(
        "id", "downloads", "_ingested_at", "_source", "year", "month", "day")


def land_dataset_extract(spark: SparkSession, tables_dir: str, at: str = EXTRACT_AT,
                         n: int = rules.DATASET_EXTRACT_SIZE, root: str | None = None) -> DataFrame:
    """Stamp and land the dataset extract below ``root``; returns this batch's lines read back."""
    root = root or work_dir(spark, "landing")
    path = ingest(_listing(spark, tables_dir, "hub_datasets"), root, DATASET_PREFIX, rules.DATASET_SOURCE_LABEL, n, at)
    return _this_batch(read_bronze(spark, path, _landed_fields(["description"])), at).select(
        "id", "downloads", "description", "_ingested_at", "_source", "year", "month", "day")


def daily_ingest(spark: SparkSession, tables_dir: str, at: str = EXTRACT_AT, root: str | None = None) -> DataFrame:
    """The scheduled run: land models, then datasets, below ``root``; returns this run's records per entity."""
    root = root or work_dir(spark, "landing")
    models = ingest(_listing(spark, tables_dir, "hub_models"), root, MODEL_PREFIX, rules.MODEL_SOURCE_LABEL,
                    rules.MODEL_EXTRACT_SIZE, at)
    datasets = ingest(_listing(spark, tables_dir, "hub_datasets"), root, DATASET_PREFIX, rules.DATASET_SOURCE_LABEL,
                      rules.DATASET_EXTRACT_SIZE, at)
    fields = _landed_fields([])
    landed = (_this_batch(read_bronze(spark, models, fields), at).withColumn("entity", F.lit("models"))
              .unionByName(_this_batch(read_bronze(spark, datasets, fields), at).withColumn("entity", F.lit("datasets"))))
    return (landed.groupBy("entity", "_source", "_ingested_at", "year", "month", "day")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("downloads").alias("downloads")))
