"""Adoption reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.context import RUN_AS_OF, as_of_col, raw_datasets, raw_models, tagged_models, task_seed
from starloom.operators.columns import keep_valid
from starloom.plans import analytics as A
from starloom.plans.dimensions import dim_authors
from starloom.plans.fact import fact_observations, tagged_observations
from starloom.plans.staging import latest_datasets, stage_datasets
from starloom.rules import MIN_DOWNLOADS
from starloom.session import work_dir
from starloom.sources.store import VersionedTable
from starloom.sources.tables import read_table


def task_leaderboard(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, n: int = 10) -> DataFrame:
    """The tasks with most downloads, each model counted once at its latest observation."""
    return A.task_leaderboard(tagged_models(spark, tables_dir, as_of), n)


def library_leaderboard(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, n: int = 10) -> DataFrame:
    """The libraries with most downloads, each model counted once."""
    return A.library_leaderboard(tagged_models(spark, tables_dir, as_of), n)


def creator_leaderboard(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, n: int = 20) -> DataFrame:
    """The authors with most downloads across their models' latest observations."""
    return A.creator_leaderboard(tagged_models(spark, tables_dir, as_of), n)


def domain_share(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Share of models and downloads per domain group."""
    return A.domain_share(tagged_models(spark, tables_dir, as_of))


def engagement_ranking(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Five most-liked models per 1,000 downloads in each domain group (at least 10,000 downloads)."""
    return A.engagement_ranking(tagged_models(spark, tables_dir, as_of))


def new_models_by_month(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Staged models per creation month and domain group."""
    return A.new_models_by_month(tagged_models(spark, tables_dir, as_of))


def stale_popular_models(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Popular or mega models not modified for over a year."""
    return A.stale_popular_models(tagged_models(spark, tables_dir, as_of), as_of_col(as_of))


def tag_frequency(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Models and downloads per tag in the models' tag lists."""
    return A.tag_frequency(tagged_models(spark, tables_dir, as_of))


def tasks_missing_from_seed(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Observed task tags the curated lookup does not label."""
    return A.tasks_missing_from_seed(tagged_models(spark, tables_dir, as_of), task_seed(spark, tables_dir))


def approx_download_quantiles(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Approximate download percentiles per task."""
    return A.approx_download_quantiles(tagged_models(spark, tables_dir, as_of))


def author_tier_mix(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Authors, models and downloads per author tier and type."""
    return A.author_tier_mix(dim_authors(tagged_models(spark, tables_dir, as_of)))


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_observations(raw_models(spark, tables_dir))


def adoption_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models and downloads per task and week with the change from the previous week."""
    return A.adoption_trend_weekly(_observations(spark, tables_dir))


def adoption_trend_monthly_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models and downloads per domain group and month with month-over-month change."""
    return A.adoption_trend_monthly_by_domain(_observations(spark, tables_dir))


def library_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads per library and month with the library's share of the month."""
    return A.library_trend_monthly(_observations(spark, tables_dir))


def model_download_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in downloads between consecutive observations of each model."""
    return A.model_download_deltas(_observations(spark, tables_dir))


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of popularity-tier changes between consecutive observations."""
    return A.tier_transitions(_observations(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str, start: str = "2024-06-01", end: str = "2024-06-30",
               n: int = 20) -> DataFrame:
    """Models whose downloads grew most between their first and last observation in a date range."""
    return A.top_movers(_observations(spark, tables_dir), start, end, n)


def author_concentration(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per day, the download share of the ten largest authors."""
    return A.author_concentration(_observations(spark, tables_dir), top)


def dataset_leaderboard(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, n: int = 20) -> DataFrame:
    """Dataset authors with most downloads, each dataset counted at its latest record."""
    return A.dataset_leaderboard(latest_datasets(raw_datasets(spark, tables_dir), as_of_col(as_of)), n)


def dataset_adoption_monthly(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Datasets and downloads per month, each dataset at its last record in the month."""
    return A.dataset_adoption_monthly(stage_datasets(raw_datasets(spark, tables_dir), as_of_col(as_of)))


def predict_missing_task(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Suggested task tags for staged models that lack one, learned from those that have one."""
    from starloom.plans.predict import predict_missing_task as _predict
    return _predict(tagged_models(spark, tables_dir, as_of))


def forecast_task_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's download level per task from the trend of its weekly history."""
    from starloom.plans.forecast import forecast_next_month
    return forecast_next_month(A.adoption_trend_weekly(_observations(spark, tables_dir)))


def base_model_lineage(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Models derived from each base model, directly or through others, with their downloads."""
    from starloom.plans.lineage import base_model_lineage as _lineage
    # Links, weights and names all come from the staged models, which are parsed once.
    return _lineage(tagged_models(spark, tables_dir, as_of).checkpoint(), read_table(spark, tables_dir, "model_cards"))


def license_mix(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Share of models and downloads per license tag."""
    return A.license_mix(tagged_models(spark, tables_dir, as_of))


def adoption_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do newer models catch on and last: models still observed, per creation month and months since."""
    observed = tagged_observations(raw_models(spark, tables_dir))
    return A.adoption_cohorts(keep_valid(observed, ["model_id"], {"downloads_count": MIN_DOWNLOADS}))


def explain_adoption_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each task's downloads changed from month to month."""
    return A.explain_adoption_change(_observations(spark, tables_dir))


def build_dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table behind the dashboard: monthly figures for every mix of domain, library, author type and tier."""
    return VersionedTable(spark, work_dir(spark, "dashboard_cube")).publish(A.dashboard_cube(_observations(spark, tables_dir)))
