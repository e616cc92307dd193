"""Star-schema builds: dimensions, the activity fact, and their data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import rules
from starloom.functions.json import field_text
from starloom.functions.time import utc_literal
from starloom.jobs.context import (
    FIRST_RUN_BEFORE, RUN_AS_OF, as_of_col, first_run_raw, raw_models, tagged_models, task_seed,
)
from starloom.operators import quality as Q
from starloom.operators.incremental import require_unique, upsert
from starloom.plans.dimensions import DIM_MODELS_COLUMNS, dim_authors, dim_date, dim_models, dim_tasks
from starloom.plans.fact import FACT_COLUMNS, FactStore, daily_activity, fact_rows, replay_fact_by_load
from starloom.plans.fact import full_refresh_fact as plan_full_refresh_fact
from starloom.plans.staging import stage_models
from starloom.session import work_dir
from starloom.sources.store import VersionedTable


def _replace_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new full version of a stored table and return the stored rows."""
    table = VersionedTable(spark, work_dir(spark, name))
    return table.publish(df, partition_by).select(*df.columns)


# ----- dimensions -----

def build_dim_authors(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Author dimension, replaced in full."""
    return _replace_table(spark, dim_authors(tagged_models(spark, tables_dir, as_of)), "dim_authors")


def build_dim_tasks(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Task dimension labelled from the curated lookup, replaced in full."""
    tagged = tagged_models(spark, tables_dir, as_of)
    return _replace_table(spark, dim_tasks(tagged, task_seed(spark, tables_dir)), "dim_tasks")


def build_dim_models(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Model dimension with its own, author and task keys, replaced in full."""
    return _replace_table(spark, dim_models(tagged_models(spark, tables_dir, as_of)), "dim_models")


def build_dim_date(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Calendar from 2020-01-01 through the run date."""
    return dim_date(spark, as_of)


# ----- the fact -----

def full_refresh_fact(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The fact rebuilt from scratch (one row per staged model at its latest load), overwriting the stored fact."""
    rows = full_refresh_fact_rows(spark, tables_dir, as_of)
    store = FactStore(spark, work_dir(spark, "fact_model_activity"))
    store.load(rows, full_refresh=True)
    return store.read().select(*FACT_COLUMNS)


def full_refresh_fact_rows(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    return _fact_of(raw_models(spark, tables_dir), as_of)


def _fact_of(raw: DataFrame, as_of: str) -> DataFrame:
    """Full-refresh fact rows of ``raw`` for a run at ``as_of``."""
    return plan_full_refresh_fact(raw, utc_literal(as_of))


def two_run_fact(spark: SparkSession, tables_dir: str, first_before: str = FIRST_RUN_BEFORE,
                 first_as_of: str = FIRST_RUN_BEFORE, as_of: str = RUN_AS_OF,
                 extra_second_run: dict | None = None) -> FactStore:
    """Run the incremental fact load twice: early rows first, then everything."""
    raw = raw_models(spark, tables_dir)
    store = FactStore(spark, work_dir(spark, "fact_model_activity"))
    store.load(_fact_of(first_run_raw(raw, first_before), first_as_of))
    store.load(plan_full_refresh_fact(raw, utc_literal(as_of), extra=extra_second_run))
    return store


def load_fact_activity(spark: SparkSession, tables_dir: str, first_before: str = FIRST_RUN_BEFORE,
                       first_as_of: str = FIRST_RUN_BEFORE, as_of: str = RUN_AS_OF) -> DataFrame:
    """The fact after a full first load and an incremental second run past the high-water mark."""
    return two_run_fact(spark, tables_dir, first_before, first_as_of, as_of).read().select(*FACT_COLUMNS)


def append_new_columns_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema evolution: the second run adds a ``gated`` column; first-run rows read it as NULL."""
    extra = {"gated": lambda record: field_text(record, "gated")}
    store = two_run_fact(spark, tables_dir, extra_second_run=extra)
    stored = store.read()
    missing = [c for c in FACT_COLUMNS if c not in stored.columns]
    if missing:
        raise RuntimeError(f"stored fact lost columns {missing}")
    return stored.select("activity_id", "ingested_at", "gated")


def backfill_fact_by_load(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Rebuild fact history by replaying the incremental load once per load time, in order.

    The load times are the distinct ``ingested_at`` values: one per
    delivery, so their number follows the load calendar, not the data.
    Pass the ``store_path`` of a stopped backfill to resume it: runs at or
    before the stored high-water mark find nothing new and add nothing.
    """
    raw = raw_models(spark, tables_dir)
    store = FactStore(spark, store_path or work_dir(spark, "fact_backfill"))
    return replay_fact_by_load(spark, raw, store).select(*FACT_COLUMNS)


def build_daily_activity(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """The stored activity fact at one row per model and day of extract, replaced in full."""
    store = FactStore(spark, store_path or work_dir(spark, "daily_activity"))
    store.load(daily_activity(raw_models(spark, tables_dir)), full_refresh=True)
    return store.read().select(*FACT_COLUMNS)


def _dims_for(spark: SparkSession, raw: DataFrame, as_of: str) -> DataFrame:
    from starloom.plans.tagging import tag_models
    when = utc_literal(as_of)
    return dim_models(tag_models(stage_models(raw, when), when))


def upsert_dim_models(spark: SparkSession, tables_dir: str, first_before: str = FIRST_RUN_BEFORE,
                      first_as_of: str = FIRST_RUN_BEFORE, as_of: str = RUN_AS_OF) -> DataFrame:
    """Merge the second run's model dimension into the stored first-run table by model id."""
    raw = raw_models(spark, tables_dir)
    table = VersionedTable(spark, work_dir(spark, "dim_models"))
    table.publish(_dims_for(spark, first_run_raw(raw, first_before), first_as_of))
    batch = _dims_for(spark, raw, as_of).checkpoint(eager=True)
    require_unique(batch, "model_id", "model dimension batch")
    merged = upsert(table.current(), batch, "model_id").select(*DIM_MODELS_COLUMNS)
    return table.publish(merged).select(*DIM_MODELS_COLUMNS)


def compare_dim_models_runs(spark: SparkSession, tables_dir: str, first_before: str = FIRST_RUN_BEFORE,
                            first_as_of: str = FIRST_RUN_BEFORE, as_of: str = RUN_AS_OF) -> DataFrame:
    """Rows of the model dimension in both runs, only the first, only the second."""
    raw = raw_models(spark, tables_dir)
    a = _dims_for(spark, first_run_raw(raw, first_before), first_as_of)
    b = _dims_for(spark, raw, as_of)
    return Q.compare_relations(a, b)


# ----- data tests -----

def check_accepted_tags(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Staged task tags outside the accepted list, with how many models carry each (a warning)."""
    staged = stage_models(raw_models(spark, tables_dir), as_of_col(as_of))
    return Q.check_accepted_values(staged, "pipeline_tag", rules.ACCEPTED_TASK_TAGS)


def check_fact_orphans(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Fact rows (after two incremental runs) whose model key is missing from the current model dimension."""
    fact = load_fact_activity(spark, tables_dir, as_of=as_of)
    dims = _dims_for(spark, raw_models(spark, tables_dir), as_of)
    return Q.check_predicate(Q.check_relationships(fact, "model_key", dims, "model_key"), F.lit(True),
                             "Missing model dimension key", ["activity_id", "model_key"])


def check_negative_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with negative downloads, each with a failure reason."""
    fact = load_fact_activity(spark, tables_dir)
    return Q.check_predicate(fact, F.col("downloads_count") < 0, "Negative downloads detected",
                             ["model_id", "downloads_count"])


def check_fact_recency(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF,
                       days: int = rules.FACT_RECENCY_DAYS) -> DataFrame:
    """One row when the newest fact date is more than ``days`` before the run date."""
    fact = _fact_of(raw_models(spark, tables_dir), as_of)
    return Q.check_recency(fact, "activity_date", days, utc_literal(as_of))


def check_unique_keys(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Repeated key values, with counts, in staged models, the model and date dimensions and the fact."""
    from starloom.plans.staging import STG_MODELS_COLUMNS
    from starloom.plans.tagging import tag_models
    raw = raw_models(spark, tables_dir)
    when = utc_literal(as_of)
    # staged models and the model dimension come from one checkpointed pass over the raw feed
    tagged = tag_models(stage_models(raw, when), when).checkpoint(eager=True)
    staged = tagged.select(*STG_MODELS_COLUMNS)
    dims = dim_models(tagged)
    cal = dim_date(spark, as_of)
    fact = load_fact_activity(spark, tables_dir, as_of=as_of)
    checks = [("stg_models", staged, "model_id"), ("dim_models", dims, "model_key"),
              ("dim_models", dims, "model_id"), ("dim_date", cal, "date_key"), ("fact", fact, "activity_id")]
    out = None
    for table, df, col in checks:
        part = Q.check_unique(df, col).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                              F.col(col).cast("string").alias("value"), "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def data_test_checks(staged: DataFrame, fact: DataFrame, dims: DataFrame, cal: DataFrame, as_of) -> list[Q.Check]:
    """The project's 19 data tests over staged models, the fact and the model and date dimensions."""
    C = Q.Check
    recency = Q.check_recency(fact, "activity_date", rules.FACT_RECENCY_DAYS, as_of)
    negative = fact.where(F.col("downloads_count") < 0)
    orphans = Q.check_relationships(fact, "model_key", dims, "model_key")
    return [
        C("stg_models.model_id.not_null", "stg_models", "not_null", "model_id"),
        C("stg_models.model_id.unique", "stg_models", "unique", "model_id"),
        C("stg_models.downloads_count.not_null", "stg_models", "not_null", "downloads_count"),
        C("stg_models.downloads_count.min_zero", "stg_models", "min_zero", "downloads_count"),
        C("stg_models.pipeline_tag.accepted_values", "stg_models", "accepted_values", "pipeline_tag",
          severity="warn", values=rules.ACCEPTED_TASK_TAGS),
        C("fact.activity_id.not_null", "fact", "not_null", "activity_id"),
        C("fact.activity_id.unique", "fact", "unique", "activity_id"),
        C("fact.model_key.relationships", "fact", "relationships", "model_key", parent=("dim_models", "model_key")),
        C("fact.downloads_count.not_null", "fact", "not_null", "downloads_count"),
        C("fact.downloads_count.min_zero", "fact", "min_zero", "downloads_count"),
        C("dim_models.model_key.not_null", "dim_models", "not_null", "model_key"),
        C("dim_models.model_key.unique", "dim_models", "unique", "model_key"),
        C("dim_models.model_id.not_null", "dim_models", "not_null", "model_id"),
        C("dim_models.model_id.unique", "dim_models", "unique", "model_id"),
        C("dim_date.date_key.not_null", "dim_date", "not_null", "date_key"),
        C("dim_date.date_key.unique", "dim_date", "unique", "date_key"),
        C("fact.all.recency", "fact", "rows", rows=recency),
        C("fact.all.negative_downloads", "fact", "rows", rows=negative),
        C("fact.all.missing_model_key", "fact", "rows", rows=orphans),
    ]


def run_data_tests(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """All 19 data tests in one report; the caller decides whether an error stops the build.

    The tagged models are computed once and checkpointed in the shared
    folder; staged models, fact rows and the model dimension are all
    projections of that copy, so the raw feed is parsed once however many
    checks read it.
    """
    from starloom.plans.staging import STG_MODELS_COLUMNS
    from starloom.plans.tagging import tag_models
    raw = raw_models(spark, tables_dir)
    when = utc_literal(as_of)
    tagged = tag_models(stage_models(raw, when), when).checkpoint(eager=True)
    staged = tagged.select(*STG_MODELS_COLUMNS)
    fact = fact_rows(tagged, when)
    dims = dim_models(tagged)
    cal = dim_date(spark, as_of)
    tables = {"stg_models": staged, "fact": fact, "dim_models": dims, "dim_date": cal}
    return Q.quality_report(tables, data_test_checks(staged, fact, dims, cal, when))


def build_star_schema(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, root: str | None = None) -> DataFrame:
    """The nightly build, in dependency order: seed, staging, tagging, snapshot, dimensions, fact.

    Every table is written to the run's warehouse folder; the staged and
    tagged models are written once and read back by everything downstream,
    so the raw feed is parsed a single time.  The snapshot runs after the
    tagged models exist, since it reads them.  ``root`` names the warehouse
    folder (a fresh one below the shared folder if not given); rerunning
    into the same root adds new table versions and history runs, and the
    fact only gains rows past its high-water mark.  Returns one row per
    table written, with its row count.
    """
    from starloom.jobs.context import raw_datasets
    from starloom.plans.history import HistoryStore
    from starloom.plans.staging import stage_datasets
    from starloom.plans.tagging import tag_models

    root = root or work_dir(spark, "warehouse")
    when = utc_literal(as_of)
    written: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        table = VersionedTable(spark, f"{root}/{name}")
        written[name] = table.publish(df, partition_by)
        return written[name]

    save("task_categories", task_seed(spark, tables_dir))
    stg = save("stg_models", stage_models(raw_models(spark, tables_dir), when))
    save("stg_datasets", stage_datasets(raw_datasets(spark, tables_dir), when))
    tagged = save("models_tagged", tag_models(stg, when))
    hist = HistoryStore(spark, f"{root}/model_history")
    hist.run(tagged, when)
    written["model_history"] = hist.read()
    save("dim_authors", dim_authors(tagged))
    save("dim_tasks", dim_tasks(tagged, written["task_categories"]))
    save("dim_models", dim_models(tagged))
    save("dim_date", dim_date(spark, as_of))
    fact = FactStore(spark, f"{root}/fact_model_activity")
    fact.load(fact_rows(tagged, when))
    written["fact_model_activity"] = fact.read()
    counts = None
    for name, df in written.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
