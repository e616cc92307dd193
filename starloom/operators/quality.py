"""Data-quality checks.

Row-level checks return the violating rows: an empty result is a pass.
Only :func:`check_not_null` treats NULL as a violation.  The report
(:func:`quality_report`) counts failures per check with one aggregate per
table, so a table is scanned once however many checks it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.time import hours_between


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str] | str) -> DataFrame:
    """Non-NULL key values that occur more than once, with their counts."""
    keys = [cols] if isinstance(cols, str) else list(cols)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the list (exact comparison), with the rows carrying each."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("models")))


def check_range(df: DataFrame, col: str, min_value=None, max_value=None) -> DataFrame:
    """Rows outside inclusive bounds (NULL is not a violation)."""
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (F.col(col) < F.lit(min_value))
    if max_value is not None:
        cond = cond | (F.col(col) > F.lit(max_value))
    return df.where(cond)


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row (an anti-join)."""
    keys = parent.select(F.col(field).alias("__pk")).where(F.col("__pk").isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__pk"), "left_anti")


def check_predicate(df: DataFrame, violation: Column, reason: str, cols: Sequence[str]) -> DataFrame:
    """Rows matching a custom violation, with a ``failure_reason``."""
    return df.where(violation).select(*cols, F.lit(reason).alias("failure_reason"))


def check_recency(df: DataFrame, col: str, days: int, as_of: Column) -> DataFrame:
    """One row when the newest date is strictly older than ``as_of`` minus ``days`` (or the table is empty)."""
    threshold = F.date_sub(F.to_date(as_of), days)
    newest = df.agg(F.max(col).alias("newest_activity_date"))
    return (newest.select(F.col("newest_activity_date").cast("date").alias("newest_activity_date"),
                          threshold.alias("threshold_date"))
            .where(F.col("newest_activity_date").isNull() | (F.col("newest_activity_date") < F.col("threshold_date"))))


def source_freshness(sources: dict[str, DataFrame], col: str, warn_hours: float, error_hours: float,
                     as_of: Column) -> DataFrame:
    """Per source: newest load time, its age in hours and pass / warn / error.

    Stale means strictly older than a threshold; an empty source is an error.
    """
    rows = None
    for name, df in sources.items():
        one = df.agg(F.max(col).alias("newest_ingested_at")).select(F.lit(name).alias("source"), "newest_ingested_at")
        rows = one if rows is None else rows.unionByName(one)
    age = hours_between(as_of, F.col("newest_ingested_at"))
    status = (F.when(F.col("newest_ingested_at").isNull() | (F.col("age_hours") > error_hours), F.lit("error"))
              .when(F.col("age_hours") > warn_hours, F.lit("warn"))
              .otherwise(F.lit("pass")))
    return rows.withColumn("age_hours", age).withColumn("status", status)


def compare_relations(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both, only in ``a`` and only in ``b`` (NULL equals NULL).

    One tagged union and one aggregate per distinct row, so neither side
    is collected; arrays compare element by element through their hash and
    equality like any other column.
    """
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b"))
              .unionByName(b.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))))
    per_row = tagged.groupBy(*cols).agg(F.max("__a").alias("in_a"), F.max("__b").alias("in_b"))
    return per_row.agg(
        F.count(F.when((F.col("in_a") == 1) & (F.col("in_b") == 1), 1)).alias("in_both"),
        F.count(F.when((F.col("in_a") == 1) & (F.col("in_b") == 0), 1)).alias("only_in_a"),
        F.count(F.when((F.col("in_a") == 0) & (F.col("in_b") == 1), 1)).alias("only_in_b"))


@dataclass
class Check:
    """One declared check: its name, the table it reads, how failures are counted, its severity."""

    name: str
    table: str
    kind: str  # not_null | unique | min_zero | accepted_values | relationships | rows
    column: str | None = None
    severity: str = "error"
    values: Sequence[str] | None = None
    parent: tuple[str, str] | None = None  # (table, column) for relationships
    rows: DataFrame | None = None  # for kind == "rows": a violation DataFrame
    fixed: int | None = None


def _count_failures(tables: dict[str, DataFrame], check: Check) -> DataFrame:
    df = tables.get(check.table)
    if check.kind == "unique":
        return check_unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "accepted_values":
        return check_accepted_values(df, check.column, check.values).agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "relationships":
        ptable, pcol = check.parent
        return check_relationships(df, check.column, tables[ptable], pcol).agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "rows":
        return check.rows.agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(check.kind)


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check_name``, ``failures`` and ``status`` (pass, or warn/error by severity).

    Row-local checks (not-null, minimum) of a table are folded into a single
    aggregate with ``count_if``; keyed checks each run their own grouped query.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ("not_null", "min_zero"):
            by_table.setdefault(c.table, []).append(c)
    for table, group in by_table.items():
        aggs = []
        for c in group:
            cond = F.col(c.column).isNull() if c.kind == "not_null" else (F.col(c.column) < 0)
            aggs.append(F.count_if(cond).alias(f"c{len(aggs)}"))
        wide = tables[table].agg(*aggs)
        stack = ", ".join(f"'{c.name}', c{i}" for i, c in enumerate(group))
        parts.append(wide.selectExpr(f"stack({len(group)}, {stack}) as (check_name, failures)"))
    for c in checks:
        if c.kind in ("not_null", "min_zero"):
            continue
        parts.append(_count_failures(tables, c).select(F.lit(c.name).alias("check_name"), F.col("failures").cast("long")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    severity = {c.name: c.severity for c in checks}
    sev_col = F.lit("error")
    for name, sev in severity.items():
        if sev != "error":
            sev_col = F.when(F.col("check_name") == name, F.lit(sev)).otherwise(sev_col)
    return report.select("check_name", F.col("failures").cast("long").alias("failures"),
                         F.when(F.col("failures") == 0, F.lit("pass")).otherwise(sev_col).alias("status"))
