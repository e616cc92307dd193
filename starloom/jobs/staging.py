"""Staging jobs: typed, deduplicated and audited records, and the curated lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import rules
from starloom.jobs.context import RUN_AS_OF, as_of_col, raw_datasets, raw_models, task_seed
from starloom.plans import raw_audit
from starloom.plans import staging as S
from starloom.plans.tagging import tag_models as _tag
from starloom.session import work_dir
from starloom.sources.store import VersionedTable


def stage_models(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF,
                 min_downloads: int = rules.MIN_DOWNLOADS) -> DataFrame:
    """Newest raw row per model id, typed and audited, then the download floor."""
    return S.stage_models(raw_models(spark, tables_dir), as_of_col(as_of), min_downloads)


def tag_models(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Staged models with domain, popularity tier, author type, age and likes per 1,000 downloads."""
    when = as_of_col(as_of)
    return _tag(S.stage_models(raw_models(spark, tables_dir), when), when)


def parse_model_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw model row as typed columns, nothing dropped or defaulted."""
    return S.parse_model_records(raw_models(spark, tables_dir))


def stage_datasets(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Typed, audited dataset rows with an id; every raw row kept."""
    return S.stage_datasets(raw_datasets(spark, tables_dir), as_of_col(as_of))


def latest_datasets(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Newest staged record per dataset id."""
    return S.latest_datasets(raw_datasets(spark, tables_dir), as_of_col(as_of))


def load_task_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated task lookup with declared types."""
    return task_seed(spark, tables_dir)


def clean_author_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw author names with their standardized form."""
    return raw_audit.clean_author_names(raw_models(spark, tables_dir))


def quarantine_model_records(spark: SparkSession, tables_dir: str, min_downloads: int = rules.MIN_DOWNLOADS) -> DataFrame:
    """Raw model rows that staging rejects, with the reason, written to a quarantine table."""
    rejected = raw_audit.quarantine_model_records(raw_models(spark, tables_dir), min_downloads)
    table = VersionedTable(spark, work_dir(spark, "quarantine_models"))
    return table.publish(rejected).select(*rejected.columns)
