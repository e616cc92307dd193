"""Whole builds with their data tests: in place, or apart and published only if no test fails."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import utc_literal
from starloom.jobs.context import FIRST_RUN_BEFORE, RUN_AS_OF, first_run_raw, raw_datasets, raw_models, task_seed
from starloom.jobs.marts import data_test_checks
from starloom.operators.quality import quality_report
from starloom.plans.dimensions import dim_authors, dim_date, dim_models, dim_tasks
from starloom.plans.fact import FactStore, fact_rows
from starloom.plans.history import HistoryStore
from starloom.plans.staging import STG_MODELS_COLUMNS, stage_models
from starloom.plans.tagging import tag_models
from starloom.rules import MIN_DOWNLOADS
from starloom.session import work_dir
from starloom.sources.store import VersionedTable


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(name, rows) of each table."""
    counts = [table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("name"), "rows") for name, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _test_report(tagged: DataFrame, tables: dict[str, DataFrame], when: Column) -> DataFrame:
    """All data tests over tables as they are stored."""
    staged = tagged.select(*STG_MODELS_COLUMNS)
    fact, dims, calendar = tables["fact"], tables["dim_models"], tables["dim_date"]
    read = {"stg_models": staged, "fact": fact, "dim_models": dims, "dim_date": calendar}
    return quality_report(read, data_test_checks(staged, fact, dims, calendar, when))


def build_and_report(spark: SparkSession, raw: DataFrame, seed: DataFrame, as_of: str, root: str,
                     min_downloads: int = MIN_DOWNLOADS, full_refresh: bool = False) -> DataFrame:
    """Build every stored table below ``root`` from the raw models, then run the data tests on them.

    Tables are written in dependency order, and each step reads what the
    last one stored.  ``full_refresh`` replaces the stored fact instead of
    adding to it.  A failing test is one row of the report: it neither hides
    others nor undoes the build.
    """
    when = utc_literal(as_of)

    def save(name: str, rows: DataFrame) -> DataFrame:
        return VersionedTable(spark, f"{root}/{name}").publish(rows)

    tables = {"task_categories": save("task_categories", seed)}
    tagged = save("models_tagged", tag_models(stage_models(raw, when, min_downloads), when))
    history = HistoryStore(spark, f"{root}/model_history")
    history.run(tagged, when)
    tables["model_history"] = history.read()
    tables["dim_authors"] = save("dim_authors", dim_authors(tagged))
    tables["dim_tasks"] = save("dim_tasks", dim_tasks(tagged, tables["task_categories"]))
    tables["dim_models"] = save("dim_models", dim_models(tagged))
    tables["dim_date"] = save("dim_date", dim_date(spark, as_of))
    fact = FactStore(spark, f"{root}/fact")
    fact.load(fact_rows(tagged, when), full_refresh)
    tables["fact"] = fact.read()

    built = _row_counts(tables).select(F.lit("table").alias("kind"), "name", "rows", F.lit("built").alias("status"))
    tests = _test_report(tagged, tables, when)
    return built.unionByName(tests.select(F.lit("test").alias("kind"), F.col("check_name").alias("name"), F.col("failures").alias("rows"), "status"))


def build_and_test(spark: SparkSession, tables_dir: str, min_downloads: int = 1000) -> DataFrame:
    """Report of the second of two builds: over early rows first, then over everything with a full refresh."""
    raw, seed, root = raw_models(spark, tables_dir), task_seed(spark, tables_dir), work_dir(spark, "build")
    build_and_report(spark, first_run_raw(raw), seed, FIRST_RUN_BEFORE, root, min_downloads)
    return build_and_report(spark, raw, seed, RUN_AS_OF, root, min_downloads, full_refresh=True)


class PublishedBuild:
    """Marts that readers always see whole: a stored one-row table names the folder of the published build.

    Builds are written to folders of their own.  Publishing writes that one
    row, so all tables change together or none does.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.pointer = VersionedTable(spark, f"{root}/published")

    def table(self, name: str) -> DataFrame | None:
        """A published table; None before the first publication."""
        pointer = self.pointer.current()
        return None if pointer is None else self.spark.read.parquet(f"{pointer.first()['folder']}/{name}")

    def build(self, raw: DataFrame, seed: DataFrame, as_of: str) -> DataFrame:
        """Build and test the marts apart, publish them if no test has status error, and report each table."""
        folder, when = work_dir(self.spark, "candidate"), utc_literal(as_of)

        def save(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{folder}/{name}")
            return self.spark.read.parquet(f"{folder}/{name}")

        tagged = save("models_tagged", tag_models(stage_models(raw, when), when))
        marts = {"dim_authors": dim_authors(tagged), "dim_tasks": dim_tasks(tagged, seed), "dim_models": dim_models(tagged),
                 "dim_date": dim_date(self.spark, as_of), "fact": fact_rows(tagged, when)}
        built = {name: save(name, rows) for name, rows in marts.items()}
        failed = _test_report(tagged, built, when).where("status = 'error'").count()
        if not failed:
            self.pointer.publish(self.spark.range(1).select(F.lit(folder).alias("folder")))
        counts = _row_counts(built).select(F.col("name").alias("table_name"), F.col("rows").alias("built_rows"))
        report = counts.withColumns({"failed_checks": F.lit(failed).cast("long"), "published": F.lit(not failed)})
        if self.pointer.current() is None:
            return report.withColumn("live_rows", F.lit(None).cast("long"))
        live = _row_counts({name: self.table(name) for name in built}).select(F.col("name").alias("table_name"), F.col("rows").alias("live_rows"))
        return report.join(live, "table_name")


def publish_tested_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two builds of the marts, each published only if its data tests pass."""
    raw, seed = raw_models(spark, tables_dir), task_seed(spark, tables_dir)
    marts = PublishedBuild(spark, work_dir(spark, "marts"))
    runs = [(first_run_raw(raw), FIRST_RUN_BEFORE), (raw, RUN_AS_OF)]
    reports = [marts.build(rows, seed, as_of).select(F.lit(run).alias("run"), "*") for run, (rows, as_of) in enumerate(runs, 1)]
    return reports[0].unionByName(reports[1])


def _is_of(author: Column, ids: list[Column], name: str) -> Column:
    """Whether a row's author is exactly ``name`` or one of its ids lies under that name; NULL never matches."""
    return F.coalesce(reduce(Column.__or__, [F.coalesce(F.startswith(c, F.lit(f"{name}/")), F.lit(False)) for c in ids], F.coalesce(author == name, F.lit(False))), F.lit(False))


def erase_author(spark: SparkSession, tables_dir: str, author: str = "tessellate-quant") -> DataFrame:
    """Erase an author from the raw tables, the fact, the history and two dimensions, and report what went.

    Each table is written anew without the author's rows, and then its
    older versions are deleted, so no stored file holds an erased row.
    Fact, history and dimensions are built from the same staged models.
    """
    def stored(name: str, rows: DataFrame) -> VersionedTable:
        table = VersionedTable(spark, work_dir(spark, name))
        table.publish(rows)
        return table

    raw = raw_models(spark, tables_dir)
    fact, history = FactStore(spark, work_dir(spark, "fact_model_activity")), HistoryStore(spark, work_dir(spark, "model_history"))
    for rows, as_of in ((first_run_raw(raw), FIRST_RUN_BEFORE), (raw, RUN_AS_OF)):
        when = utc_literal(as_of)
        tagged = tag_models(stage_models(rows, when), when).checkpoint()
        fact.load(fact_rows(tagged, when))
        history.run(tagged, when)
    versioned = {"model_raw": stored("model_raw", raw), "dataset_raw": stored("dataset_raw", raw_datasets(spark, tables_dir)),
                 "dim_models": stored("dim_models", dim_models(tagged)), "dim_authors": stored("dim_authors", dim_authors(tagged))}
    return erase_from_stores(versioned, fact, history, author)


def erase_from_stores(tables: dict[str, VersionedTable], fact: FactStore, history: HistoryStore, author: str) -> DataFrame:
    """Erase ``author`` from each store: (table_name, rows_removed, rows_left).

    Case and spaces of the name matter.  Repeated rows of others stay as they are.
    """
    spark = fact.spark

    def matches(name: str) -> Column:
        if name.endswith("_raw"):
            # Only a record that holds the name, or escapes that may spell it, needs to be parsed.
            candidate = F.contains("raw_data", F.lit(author)) | F.contains("raw_data", F.lit("\\"))
            author_field, *ids = [F.get_json_object("raw_data", f"$.{key}") for key in ("author", "modelId", "id")]
            return F.when(candidate, _is_of(author_field, ids, author)).otherwise(False)
        return _is_of(F.col("author_name"), [], author) if name == "dim_authors" else _is_of(F.col("author"), [F.col("model_id")], author)

    report = []

    def erase(name: str, rows: DataFrame, rewrite) -> None:
        gone, total = rows.agg(F.count_if(matches(name)), F.count("*")).first()
        if gone:
            rewrite(rows.where(~matches(name)))
        report.append((name, gone, total - gone))

    def rewrite_table(table: VersionedTable):
        def write(rows: DataFrame) -> None:
            table.publish(rows)
            table.drop_older()
        return write

    def rewrite_fact(rows: DataFrame) -> None:
        fact.replace(rows)
        fact.table.drop_older()

    for name, table in tables.items():
        erase(name, table.current(), rewrite_table(table))
    erase("fact", fact.read(), rewrite_fact)
    erase("model_history", history.read(), history.rewrite)
    return spark.createDataFrame(report, "table_name string, rows_removed long, rows_left long")
