"""The model activity fact: one row per model and load time, with four dimension keys.

Keys are content hashes of natural keys, so they are computed on the fact
rows directly; the dimensions are built from the same rows and hold every
key that appears.  The stored fact is partitioned by ``activity_date``; a
normal incremental run appends only its new day partitions.
"""

from __future__ import annotations

import datetime as _dt
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from starloom import rules
from starloom.functions.keys import surrogate_key, timestamp_text
from starloom.functions.time import date_key, parse_timestamp, utc_literal
from starloom.operators.incremental import after_high_water_mark, append_new_columns, require_unique, upsert
from starloom.operators.columns import keep_valid
from starloom.operators.dedupe import latest_per_key
from starloom.plans.staging import add_audit_columns, keyed_model_rows, model_observations, stage_models, type_model_rows
from starloom.plans.tagging import tag_models
from starloom.session import work_dir
from starloom.sources.store import VersionedTable, list_dirs, rebalanced

FACT_COLUMNS = [
    "activity_id", "model_key", "author_key", "task_key", "activity_date_key", "model_id", "author",
    "pipeline_tag", "library_name", "popularity_tier", "downloads_count", "likes_count",
    "likes_per_1k_downloads", "model_age_days", "activity_date", "ingested_at",
]
FACT_SCHEMA = StructType([
    StructField("activity_id", StringType()), StructField("model_key", StringType()),
    StructField("author_key", StringType()), StructField("task_key", StringType()),
    StructField("activity_date_key", IntegerType()), StructField("model_id", StringType()),
    StructField("author", StringType()), StructField("pipeline_tag", StringType()),
    StructField("library_name", StringType()), StructField("popularity_tier", StringType()),
    StructField("downloads_count", LongType()), StructField("likes_count", LongType()),
    StructField("likes_per_1k_downloads", DoubleType()), StructField("model_age_days", IntegerType()),
    StructField("activity_date", DateType()), StructField("ingested_at", TimestampType()),
])
FACT_KEY = "activity_id"
FACT_MARK = "ingested_at"
FACT_PARTITION = "activity_date"
# Rows that one task of a replayed run appends.
ROWS_PER_FILE = 50_000


def activity_id(model_id: Column | str = "model_id", ingested_at: Column | str = "ingested_at") -> Column:
    """Hash of the model id and the load time in the fixed key format."""
    ts = F.col(ingested_at) if isinstance(ingested_at, str) else ingested_at
    return surrogate_key(model_id, timestamp_text(ts))


def fact_rows(tagged: DataFrame, as_of: Column, calendar_start: str = rules.CALENDAR_START,
              extra: list[str] | None = None) -> DataFrame:
    """Fact rows of tagged models: keys, calendar key and measures.

    ``activity_date_key`` is the calendar key of the load date, NULL when
    the date lies outside the calendar (``calendar_start`` to the run date).
    """
    d = F.to_date("ingested_at")
    in_calendar = (d >= F.lit(calendar_start).cast("date")) & (d <= F.to_date(as_of))
    computed = {
        "activity_id": activity_id(),
        "model_key": surrogate_key("model_id"),
        "author_key": surrogate_key("author"),
        "task_key": surrogate_key("pipeline_tag"),
        "activity_date": d,
        "activity_date_key": F.when(in_calendar, date_key(d)),
    }
    return tagged.select(*[computed[c].alias(c) if c in computed else F.col(c) for c in FACT_COLUMNS],
                         *(extra or []))


def full_refresh_fact(raw: DataFrame, as_of: Column, min_downloads: int = rules.MIN_DOWNLOADS,
                      extra: dict | None = None) -> DataFrame:
    """The fact rebuilt from scratch: one row per staged model at its latest load.

    ``extra`` maps added fact columns to functions of the kept raw record,
    computed while staging parses it (no second pass over the raw rows).
    """
    tagged = tag_models(stage_models(raw, as_of, min_downloads, extra=extra), as_of)
    return fact_rows(tagged, as_of, extra=list(extra or {}))


def fact_activity(tagged: DataFrame, as_of: Column, existing: DataFrame | None = None,
                  full_refresh: bool = False) -> DataFrame:
    """The next state of the fact as a DataFrame: the tagged models' rows, loaded incrementally into ``existing``.

    First run, empty ``existing`` or ``full_refresh``: all rows.  Otherwise
    rows past the high-water mark on ``ingested_at``, upserted by
    ``activity_id``.  :class:`FactStore` applies the same rule to a stored
    table partition by partition.
    """
    from starloom.operators.incremental import incremental_load
    return incremental_load(fact_rows(tagged, as_of), existing, FACT_KEY, FACT_MARK, full_refresh)


def tagged_observations(raw: DataFrame) -> DataFrame:
    """One tagged row per model and load time, by staging's tie rules, as of that load and before any floor."""
    at = F.col("ingested_at")
    return tag_models(add_audit_columns(type_model_rows(model_observations(raw)).drop("raw_data"), "stg_models", at), at)


def fact_observations(raw: DataFrame, min_downloads: int = rules.MIN_DOWNLOADS) -> DataFrame:
    """Every qualifying observation: one fact row per model and load time, in one pass.

    Each (model, load) pair keeps its row by staging's tie rules and is
    classified as of its own load time, exactly as a run at that load time
    would have classified it.  This is what replaying the incremental load
    once per load time accumulates, computed as a single distributed job.
    """
    return observed_facts(tagged_observations(raw), min_downloads)


def observed_facts(observed: DataFrame, min_downloads: int = rules.MIN_DOWNLOADS) -> DataFrame:
    """The fact rows of tagged observations that reach the download floor."""
    return fact_rows(keep_valid(observed, ["model_id"], {"downloads_count": min_downloads}), F.col("ingested_at"))


def daily_activity(raw: DataFrame, min_downloads: int = rules.MIN_DOWNLOADS) -> DataFrame:
    """One fact row per model and day of extract, whatever the loads: late, repeated or twice a day.

    A record's extract stamp takes the place of its load time everywhere.
    Where it cannot be read, the first load of its file does.  Each day keeps
    its latest extract, then the download floor applies; another row of the
    day never stands in.
    """
    stamp = parse_timestamp(F.get_json_object("raw_data", "$._ingested_at"))
    keyed = keyed_model_rows(raw).withColumn("extracted", stamp)
    # One row per file and load, so that the join carries first loads only.
    first_loads = raw.groupBy("source_file").agg(F.min("ingested_at").alias("first_load"))
    timed = keyed.join(first_loads, "source_file").withColumn("ingested_at", F.coalesce("extracted", "first_load")).drop("extracted", "first_load")
    daily = latest_per_key(timed.withColumn("day", F.to_date("ingested_at")), ["model_id", "day"], ["ingested_at", "source_file", "raw_data"])
    at = F.col("ingested_at")
    return observed_facts(tag_models(add_audit_columns(type_model_rows(daily).drop("raw_data"), "stg_models", at), at), min_downloads)


class FactStore:
    """The stored fact: versioned folders, each partitioned by ``activity_date`` and edition.

    A run whose rows collide with no stored key appends files to the days it
    lands in (one Spark job, visible at commit).  A run that must replace
    stored rows writes its days anew as another edition, then publishes which
    edition of each day counts: other days' files stay as they are, and
    readers see all replaced days change at once.  A full refresh is a new
    version.  The columns that any run added are kept beside the rows, and
    read as NULL for earlier ones.
    """

    FIRST_EDITION = "first"

    def __init__(self, spark: SparkSession, path: str, key: str = FACT_KEY, partition_by: str = FACT_PARTITION):
        self.spark = spark
        self.table = VersionedTable(spark, path, FACT_SCHEMA)
        self.columns = VersionedTable(spark, f"{path}/columns")
        self.key = key
        self.partition_by = partition_by
        self._known: tuple[int | None, list[str]] = (None, [])  # a version of `columns` and the names in it

    def _known_columns(self) -> list[str]:
        """Names of the stored columns, read again only when a run has added some."""
        version = self.columns.latest_version()
        if version != self._known[0]:
            self._known = (version, self.columns.current().columns)
        return self._known[1]

    def _editions(self) -> VersionedTable:
        """(day, edition) of the days that were written anew since the last full refresh."""
        return VersionedTable(self.spark, f"{self.table.path}/editions-{self.table.latest_version()}")

    def _with_editions(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the edition that counts for their day."""
        editions = self._editions().current()
        if editions is None:
            return rows.withColumn(name, F.lit(self.FIRST_EDITION))
        named = editions.select(self.partition_by, F.col("edition").alias(name))
        return rows.join(named, self.partition_by, "left").withColumn(name, F.coalesce(name, F.lit(self.FIRST_EDITION)))

    def read(self) -> DataFrame | None:
        """The current version with every column that any run added; None before the first run."""
        v = self.table.latest_version()
        if v is None:
            return None
        schema = self.columns.current().schema
        if not self._days(v):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(StructType([*schema, StructField("edition", StringType())])).parquet(self.table.version_path(v))
        return self._with_editions(stored, "current").where("edition = current").select(*schema.names)

    def _days(self, version: int) -> list[str]:
        """The dates that a version holds rows of; none when a run had nothing to store."""
        prefix = f"{self.partition_by}="
        return [d.removeprefix(prefix) for d in list_dirs(self.spark, self.table.version_path(version)) if d.startswith(prefix)]

    def high_water_mark(self) -> Column | None:
        """The greatest stored ``ingested_at``, read from the newest ``activity_date`` partition only.

        ``activity_date`` is the date of ``ingested_at``, so the greatest load
        time lies in the greatest date partition; the scan is pruned to it.
        """
        v = self.table.latest_version()
        days = [] if v is None else self._days(v)
        if not days:
            return None
        return self.read().where(F.col(self.partition_by) == F.lit(max(days)).cast("date")).select(F.max(FACT_MARK)).scalar()

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows`` as a new version, in place of everything stored before."""
        self.columns.publish(rows.limit(0))
        self.table.publish(rows.withColumn("edition", F.lit(self.FIRST_EDITION)), [self.partition_by, "edition"])

    def load(self, rows: DataFrame, full_refresh: bool = False) -> None:
        """Apply one incremental run: rows past the high-water mark, upserted by key.

        An absent or empty target, or ``full_refresh``, loads everything as a
        new version.  Otherwise the batch must not repeat a key; if none of
        its keys is stored it is appended, else the days it lands in are
        merged and written anew.
        """
        current = self.read()
        mark = self.high_water_mark()
        if current is None or mark is None or full_refresh:
            self.replace(rows)
            return
        # computed once and kept in the shared checkpoint folder: the checks and the write read it back
        batch = rows.where(F.col(FACT_MARK) > mark).checkpoint(eager=True)
        require_unique(batch, self.key)
        first, last = batch.agg(F.min(self.partition_by), F.max(self.partition_by)).first()
        if first is None:
            return
        # Only dates the batch lands in can hold a colliding key; literal bounds prune the scan to them.
        existing = current.where(F.col(self.partition_by).between(first, last))
        if existing.join(batch.select(self.key), self.key, "left_semi").limit(1).count():
            self._replace_days(existing, batch)
        else:
            self.append(batch)

    def _replace_days(self, existing: DataFrame, batch: DataFrame) -> None:
        """Write the days of ``batch`` anew, merged with their ``existing`` rows, and let them count."""
        days, edition = batch.select(self.partition_by).distinct(), uuid4().hex
        merged = upsert(existing.join(days, self.partition_by, "left_semi"), batch, self.key)
        self._write(merged.withColumn("edition", F.lit(edition)))
        replaced = days.withColumn("edition", F.lit(edition))
        editions = self._editions()
        earlier = editions.current()
        editions.publish(replaced if earlier is None else earlier.join(days, self.partition_by, "left_anti").unionByName(replaced))

    def append(self, batch: DataFrame, rebalance: bool = True) -> None:
        """Append rows already known to be past the mark (first run: publish the first version).

        Pass ``rebalance=False`` for rows of one day that are read from files of sensible size.
        """
        if self.table.latest_version() is None:
            self.replace(batch)
        else:
            self._write(self._with_editions(batch, "edition"), rebalance)

    def _write(self, rows: DataFrame, rebalance: bool = True) -> None:
        if set(rows.columns) - {"edition"} - set(self._known_columns()):
            self.columns.publish(append_new_columns(self.columns.current(), rows.drop("edition").limit(0)))
        partitions = [self.partition_by, "edition"]
        path = self.table.version_path(self.table.latest_version())
        (rebalanced(rows, partitions) if rebalance else rows).write.mode("append").partitionBy(*partitions).parquet(path)


def run_fact_load(store: FactStore, raw: DataFrame, as_of: str, extra: dict | None = None,
                  full_refresh: bool = False) -> None:
    """One run of the incremental fact load over ``raw`` with run time ``as_of``."""
    when = utc_literal(as_of)
    store.load(full_refresh_fact(raw, when, extra=extra), full_refresh=full_refresh)


def replay_fact_by_load(spark: SparkSession, raw: DataFrame, store: FactStore,
                        loads: list[_dt.datetime] | None = None) -> DataFrame:
    """Replay the incremental load once per load time, in order, persisting the fact between runs.

    The observations after the stored high-water mark are parsed and
    classified once, as of their own load times, into a shared table
    partitioned by load.  Each run then reads one partition and appends it,
    so a stopped replay resumes after its last run.  A load's rows lie in
    several files when they are many, so that tasks share its run.  ``loads`` ends the
    replay at the latest of its times; without it, all loads are replayed.
    """
    mark = store.high_water_mark()
    pending = raw if mark is None else raw.where(F.col(FACT_MARK) > mark)
    if loads:
        pending = pending.where(F.col(FACT_MARK) <= F.lit(max(loads)))
    staged = work_dir(spark, "fact_observations")
    rows = fact_observations(pending).withColumn("load", F.unix_micros(FACT_MARK))
    rebalanced(rows, ["load"]).write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("load").parquet(staged)
    for load in sorted(int(d.removeprefix("load=")) for d in list_dirs(spark, staged) if d.startswith("load=")):
        store.append(spark.read.schema(FACT_SCHEMA).parquet(f"{staged}/load={load}"), rebalance=False)
    current = store.read()
    return current if current is not None else spark.createDataFrame([], FACT_SCHEMA)
