"""History jobs: type-2 model history over runs, and its reporting view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.context import FIRST_RUN_BEFORE, RUN_AS_OF, first_run_raw, raw_datasets, raw_models
from starloom.operators.history import flag_current
from starloom.operators.joins import as_of_join
from starloom.plans.fact import observed_facts, tagged_observations
from starloom.plans.history import (
    HISTORY_COLUMNS, HistoryStore, dataset_store, load_dataset_history, observed_history, replay_history_by_load, snapshot_run,
)
from starloom.session import work_dir


def two_run_history(spark: SparkSession, tables_dir: str, first_before: str = FIRST_RUN_BEFORE,
                    first_as_of: str = FIRST_RUN_BEFORE, as_of: str = RUN_AS_OF) -> HistoryStore:
    """Run the history snapshot twice: over early rows first, then over everything."""
    raw = raw_models(spark, tables_dir)
    store = HistoryStore(spark, work_dir(spark, "model_history"))
    snapshot_run(store, first_run_raw(raw, first_before), first_as_of)
    snapshot_run(store, raw, as_of)
    return store


def snapshot_model_history(spark: SparkSession, tables_dir: str, first_before: str = FIRST_RUN_BEFORE,
                           first_as_of: str = FIRST_RUN_BEFORE, as_of: str = RUN_AS_OF) -> DataFrame:
    """Type-2 history after two snapshot runs, with models that left the source closed."""
    return two_run_history(spark, tables_dir, first_before, first_as_of, as_of).read().select(*HISTORY_COLUMNS)


def current_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history's versions with a current flag and an open end shown as 9999-12-31."""
    hist = flag_current(two_run_history(spark, tables_dir).read())
    return hist.select("model_id", "scd_id", "valid_from", "valid_to", "is_current", "valid_to_display")


def replay_model_history(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """History rebuilt with one snapshot run per load time, including models that leave and return.

    Pass the ``store_path`` of a stopped replay to resume it after its last
    committed run.
    """
    store = HistoryStore(spark, store_path or work_dir(spark, "model_history_replay"))
    return replay_history_by_load(store, raw_models(spark, tables_dir)).select(*HISTORY_COLUMNS)


def join_fact_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation with the attributes that its model had at the time.

    Facts and versions come from one pass over the raw feed.
    """
    observed = tagged_observations(raw_models(spark, tables_dir)).checkpoint()
    facts = observed_facts(observed).select("activity_id", "model_id", "ingested_at", "downloads_count")
    carried = ["scd_id", "valid_from", "author", "pipeline_tag", "domain_group", "popularity_tier"]
    return as_of_join(facts, observed_history(observed), "model_id", "ingested_at", carried)


def dataset_history(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Type-2 history of dataset records, as one snapshot run per load would leave it.

    Pass the ``store_path`` of an earlier run to add only the loads after it.
    """
    store = dataset_store(spark, store_path or work_dir(spark, "dataset_history"))
    return load_dataset_history(store, raw_datasets(spark, tables_dir))
