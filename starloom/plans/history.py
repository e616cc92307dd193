"""Type-2 history of model attributes, versioned on the record's last-modified time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from starloom import rules
from starloom.functions.time import utc_literal
from starloom.operators.dedupe import latest_per_key
from starloom.operators.history import VERSION_COLUMNS, replayed_versions, snapshot_rows
from starloom.plans.fact import tagged_observations
from starloom.plans.staging import RAW_ORDER, stage_datasets_with_lineage, stage_models
from starloom.plans.tagging import tag_models
from starloom.sources.store import VersionedTable, path_exists

HISTORY_KEY = "model_id"
HISTORY_UPDATED_AT = "updated_at"
TRACKED = [
    "model_id", "model_name", "author", "pipeline_tag", "library_name", "downloads_count", "likes_count",
    "popularity_tier", "domain_group", "created_at", "updated_at",
]
HISTORY_COLUMNS = TRACKED + VERSION_COLUMNS
TRACKED_SCHEMA = (
    "model_id string, model_name string, author string, pipeline_tag string, library_name string, downloads_count bigint, "
    "likes_count bigint, popularity_tier string, domain_group string, created_at timestamp, updated_at timestamp"
)
VERSION_SCHEMA = "scd_id string, valid_from timestamp, valid_to timestamp"
TRACKED_DATASET_SCHEMA = (
    "dataset_id string, author string, downloads_count bigint, likes_count bigint, paper_id string, created_at timestamp, updated_at timestamp"
)


class HistoryStore:
    """Stored history of records by key, one committed folder per run that holds what the run changed.

    Run ``n`` writes ``v=n/part=latest`` (the newest versions that it opened or
    closed) and ``v=n/part=superseded`` (versions it replaced for good) in a
    single job.  The state of a run is each key's row of the last run that
    wrote one.  Every few runs write the whole state (``part=kept``) along,
    so that no run reads many folders.
    """

    RUNS_BETWEEN_FULL = 12

    def __init__(self, spark: SparkSession, path: str, key: str = HISTORY_KEY, updated_at: str = HISTORY_UPDATED_AT,
                 tracked: str = TRACKED_SCHEMA):
        self.spark = spark
        self.runs = VersionedTable(spark, path)
        self.key = key
        self.updated_at = updated_at
        self.schema = StructType.fromDDL(f"{tracked}, {VERSION_SCHEMA}")
        self.tracked = [c for c in self.schema.names if c not in VERSION_COLUMNS]

    def last_run_time(self):
        """The run time recorded by the last committed run, or None before the first run."""
        v = self.runs.latest_version()
        return None if v is None else self.spark.read.parquet(self._stamp(v)).select("valid_from").first()[0]

    def _stamp(self, version: int) -> str:
        """The folder of a run's own row, whose name tells whether the run wrote the whole state."""
        full = f"{self.runs.version_path(version)}/part=full_run"
        return full if path_exists(self.spark, full) else full.replace("full_run", "run")

    def _since_full(self) -> list[int]:
        """The last run that wrote the whole state, and those after it."""
        recent = []
        for version in reversed(self.runs.versions()):
            recent.append(version)
            if self._stamp(version).endswith("full_run"):
                break
        return recent

    def _read(self, versions: list[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField("v", IntegerType()), StructField("part", StringType())])
        return self.spark.read.schema(schema).option("basePath", self.runs.path).parquet(*map(self.runs.version_path, versions))

    def _latest(self, recent: list[int]) -> DataFrame | None:
        """Each key's newest version; None before the first run."""
        if not recent:
            return None
        rows = self._read(recent).where(F.col("part").isin("latest", "kept"))
        return (latest_per_key(rows, [self.key], ["v"]) if len(recent) > 1 else rows).select(*self.schema.names)

    def _publish(self, rows: DataFrame, when: Column, full: bool) -> None:
        # one bookkeeping row records the run time, so a stopped replay can resume after it
        stamp = self.spark.range(1).select(when.alias("valid_from"), F.lit("full_run" if full else "run").alias("part"))
        # few partition values, on rows already sized by the join: no rebalance needed
        self.runs.publish((rows if full else rows.where("part != 'kept'")).unionByName(stamp, allowMissingColumns=True), ["part"], rebalance=False)

    def run(self, current: DataFrame, as_of, present: str | None = None) -> None:
        """Apply one snapshot run at run time ``as_of`` (text or a timestamp column)."""
        when = as_of if isinstance(as_of, Column) else utc_literal(as_of)
        recent = self._since_full()
        out = snapshot_rows(self._latest(recent), current, self.key, self.updated_at, when, self.tracked, present)
        self._publish(out, when, full=not recent or len(recent) >= self.RUNS_BETWEEN_FULL)

    def run_each(self, observations: DataFrame, at: str, present: str | None = None) -> None:
        """Apply one snapshot run for each time in ``at`` after the last run, in time order, all in one pass.

        ``observations`` hold at most one row per key and time; see
        :func:`replayed_versions` for ``present``.  Without new ones, nothing is written.
        """
        done, recent = self.last_run_time(), self._since_full()
        new = observations if done is None else observations.where(F.col(at) > F.lit(done))
        newest = new.agg(F.max(at)).first()[0]
        if newest is None:
            return
        rows = replayed_versions(self._latest(recent), new, self.key, self.updated_at, at, self.tracked, present)
        # The first run holds the whole state; later ones only keys with new observations.
        self._publish(rows, F.lit(newest), full=not recent)

    def read(self) -> DataFrame:
        """Every version: those that each run superseded, and each key's newest one."""
        runs = self.runs.versions()
        if not runs:
            raise RuntimeError("history has no run yet")
        superseded = self._read(runs).where("part = 'superseded'").select(*self.schema.names)
        return superseded.unionByName(self._latest(self._since_full()))

    def rewrite(self, versions: DataFrame) -> None:
        """Store ``versions`` as the whole history, in a new run that repeats the last run's time, and delete the runs before."""
        newest = F.row_number().over(Window.partitionBy(self.key).orderBy(F.desc("valid_from"), F.desc_nulls_first("valid_to"))) == 1
        rows = versions.withColumn("part", F.when(newest, "latest").otherwise("superseded"))
        self._publish(rows, F.lit(self.last_run_time()), full=True)
        self.runs.drop_older()


def model_history(tagged: DataFrame, history: DataFrame | None, as_of) -> DataFrame:
    """All versions after one snapshot of the tagged models over a history table (a DataFrame form).

    :class:`HistoryStore` applies the same step to stored per-key state.
    """
    from starloom.operators.history import snapshot_scd2
    when = as_of if isinstance(as_of, Column) else utc_literal(as_of)
    return snapshot_scd2(history, tagged, HISTORY_KEY, HISTORY_UPDATED_AT, when, TRACKED).select(*HISTORY_COLUMNS)


def snapshot_run(store: HistoryStore, raw: DataFrame, as_of: str) -> None:
    """One snapshot over the tagged models of ``raw`` at run time ``as_of``; absent models are closed."""
    when = utc_literal(as_of)
    store.run(tag_models(stage_models(raw, when), when), when)


def replay_history_by_load(store: HistoryStore, raw: DataFrame, loads: list[_dt.datetime] | None = None,
                           min_downloads: int = rules.MIN_DOWNLOADS) -> DataFrame:
    """Run the snapshot once per load time, in order, each run touching only that load's models.

    A model's staged row changes only when a load carries it: models with
    rows at load ``t`` either appear with their newest row (at or above
    the floor) or leave (below it); every other model keeps the staged row
    it had, which cannot open or close a version.  So run ``t`` needs only
    load ``t``'s models, flagged present or gone, and a model's runs need
    only its own rows.  All loads after the store's last run are therefore
    parsed and applied in one pass.  ``loads`` confines the replay to the
    span of its times.
    """
    pending, done = raw, store.last_run_time()
    if done is not None:  # reads later loads only
        pending = pending.where(F.col("ingested_at") > F.lit(done))
    if loads:
        pending = pending.where(F.col("ingested_at").between(F.lit(min(loads)), F.lit(max(loads))))
    flagged = tagged_observations(pending).withColumn("present", F.col("downloads_count") >= min_downloads)
    store.run_each(flagged, "ingested_at", "present")
    return store.read()


def observed_history(observed: DataFrame, min_downloads: int = rules.MIN_DOWNLOADS) -> DataFrame:
    """The versions that :func:`replay_history_by_load` stores, from all tagged observations in one pass."""
    flagged = observed.withColumn("present", F.col("downloads_count") >= min_downloads)
    return replayed_versions(None, flagged, HISTORY_KEY, HISTORY_UPDATED_AT, "ingested_at", TRACKED, "present").select(*HISTORY_COLUMNS)


def dataset_store(spark: SparkSession, path: str) -> HistoryStore:
    return HistoryStore(spark, path, "dataset_id", "updated_at", TRACKED_DATASET_SCHEMA)


def load_dataset_history(store: HistoryStore, raw: DataFrame) -> DataFrame:
    """Bring the stored dataset history up to the newest load of ``raw``, as one run per load would, and return it."""
    staged = stage_datasets_with_lineage(raw, F.col("ingested_at"))
    store.run_each(latest_per_key(staged, ["dataset_id", "ingested_at"], RAW_ORDER[1:]), "ingested_at")
    return store.read()
