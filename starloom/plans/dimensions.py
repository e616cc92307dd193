"""Dimensions of the star schema, rebuilt in full each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import rules
from starloom.functions.keys import surrogate_key
from starloom.functions.numeric import rounded_mean
from starloom.operators.aggregate import most_frequent
from starloom.operators.joins import enrich_with_defaults
from starloom.plans.tagging import author_tier, author_type, domain_group
from starloom.sources.calendar import dim_date as _dim_date

DIM_AUTHORS_COLUMNS = [
    "author_key", "author_name", "author_type", "total_models", "total_downloads", "total_likes",
    "avg_downloads_per_model", "max_model_downloads", "first_model_date", "last_activity_date",
    "primary_task", "primary_library", "author_tier",
]
DIM_TASKS_COLUMNS = [
    "task_key", "pipeline_tag", "task_display_name", "domain_group", "task_description", "model_count",
    "total_downloads", "avg_downloads", "total_likes",
]
DIM_MODELS_COLUMNS = [
    "model_key", "model_id", "model_name", "author", "author_key", "pipeline_tag", "task_key", "library_name",
    "domain_group", "popularity_tier", "author_type", "tags_raw", "model_age_days", "created_at", "updated_at",
    "ingested_at",
]


def dim_authors(tagged: DataFrame) -> DataFrame:
    """One row per non-NULL author: totals, first and last dates, primary task and library, tier.

    Everything, including both most-frequent values, is one ``groupBy``:
    one shuffle, with partial aggregation before it, so an author holding
    a large share of the models does not land whole in one buffer.  The
    tagged rows are unique on ``model_id`` (staging keeps one row per
    model), so counting rows counts distinct models without the extra
    shuffle an exact distinct count would plan.
    """
    agg = (tagged.where(F.col("author").isNotNull())
           .groupBy("author")
           .agg(F.count("model_id").alias("total_models"),
                F.sum("downloads_count").alias("total_downloads"),
                F.sum("likes_count").alias("total_likes"),
                rounded_mean(F.sum("downloads_count"), F.count("downloads_count")).alias("avg_downloads_per_model"),
                F.max("downloads_count").alias("max_model_downloads"),
                F.min("created_at").alias("first_model_date"),
                F.max("updated_at").alias("last_activity_date"),
                most_frequent("pipeline_tag").alias("primary_task"),
                most_frequent("library_name").alias("primary_library")))
    return agg.select(
        surrogate_key("author").alias("author_key"),
        F.col("author").alias("author_name"),
        author_type("author").alias("author_type"),
        "total_models", "total_downloads", "total_likes", "avg_downloads_per_model", "max_model_downloads",
        "first_model_date", "last_activity_date",
        F.coalesce("primary_task", F.lit(rules.UNKNOWN)).alias("primary_task"),
        F.coalesce("primary_library", F.lit(rules.UNKNOWN)).alias("primary_library"),
        author_tier("total_downloads").alias("author_tier"),
    )


def dim_tasks(tagged: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per observed non-NULL task tag, labelled from the curated lookup.

    The aggregate runs first and the lookup (a curated table, size-checked)
    is broadcast into the much smaller result.  Lookup tasks no model has
    do not appear.  Rows are unique on ``model_id``, so a row count is the
    distinct model count.
    """
    agg = (tagged.where(F.col("pipeline_tag").isNotNull())
           .groupBy("pipeline_tag")
           .agg(F.count("model_id").alias("model_count"),
                F.sum("downloads_count").alias("total_downloads"),
                rounded_mean(F.sum("downloads_count"), F.count("downloads_count")).alias("avg_downloads"),
                F.sum("likes_count").alias("total_likes")))
    labelled = enrich_with_defaults(agg, categories, "pipeline_tag", {
        "task_display_name": ("display_name", "pipeline_tag"),
        "task_description": ("description", F.lit(rules.NO_DESCRIPTION)),
    })
    return labelled.select(
        surrogate_key("pipeline_tag").alias("task_key"), "pipeline_tag", "task_display_name",
        domain_group("pipeline_tag").alias("domain_group"), "task_description", "model_count",
        "total_downloads", "avg_downloads", "total_likes")


def model_key(model_id: Column | str = "model_id") -> Column:
    return surrogate_key(model_id)


def dim_models(tagged: DataFrame, authors: DataFrame | None = None, tasks: DataFrame | None = None) -> DataFrame:
    """Current attributes of each staged model with its own key and its author and task keys.

    Dimension keys are hashes of the natural key, and both dimensions are
    built from the same rows, so every non-NULL author and task has a row
    there.  The keys are therefore computed in place, with no join and no
    shuffle of the model table.  Pass ``authors``/``tasks`` built from other
    rows to resolve keys by joining instead (unmatched keys become NULL).
    """
    out = tagged.withColumns({
        "model_key": model_key(),
        "author_key": surrogate_key("author"),
        "task_key": surrogate_key("pipeline_tag"),
    })
    if authors is not None:
        out = out.drop("author_key").join(
            authors.select(F.col("author_name").alias("author"), "author_key"), "author", "left")
    if tasks is not None:
        out = out.drop("task_key").join(tasks.select("pipeline_tag", "task_key"), "pipeline_tag", "left")
    return out.select(*DIM_MODELS_COLUMNS)


def dim_date(spark: SparkSession, as_of, start: str = rules.CALENDAR_START) -> DataFrame:
    """Calendar from ``start`` through the run date."""
    return _dim_date(spark, as_of, start)
