"""Forecasting a task's downloads from its weekly adoption history (least-squares trend)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_trend(history: DataFrame, group: str, x: str, y: str, weight: Column | float = 1.0) -> DataFrame:
    """Per group: weighted least-squares intercept and slope of ``y`` on ``x`` from one aggregation of sums.

    A group with a single point (or all points at one ``x``) gets slope 0
    and its mean as intercept.
    """
    w = weight if isinstance(weight, Column) else F.lit(weight)
    px, py = F.col(x).cast("double"), F.col(y).cast("double")
    agg = history.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(x).alias("places"), F.sum(w).alias("sw"), F.sum(w * px).alias("sx"),
        F.sum(w * py).alias("sy"), F.sum(w * px * py).alias("sxy"), F.sum(w * px * px).alias("sxx"))
    denom = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("places") > 1) & (denom != 0),
                   (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return agg.select(group, "n", slope.alias("slope"),
                      ((F.col("sy") - slope * F.col("sx")) / F.col("sw")).alias("intercept"))


def forecast_next_month(weekly: DataFrame, half_life_weeks: float = 8.0) -> DataFrame:
    """Every task's download level in the month after the newest week of the whole history.

    ``weekly`` has ``pipeline_tag``, ``week`` (a Monday) and ``downloads``.
    All weeks count, each half as much as one ``half_life_weeks`` later.  The
    trend is evaluated at the middle of the month and floored at 0; a task
    last seen long ago is forecast for the same month as the others.
    """
    newest = weekly.select(F.max("week")).scalar()
    dated = weekly.withColumn("x", F.datediff("week", newest) / F.lit(7.0))
    trend = linear_trend(dated, "pipeline_tag", "x", "downloads", F.pow(F.lit(2.0), F.col("x") / half_life_weeks))
    last = (weekly.groupBy("pipeline_tag").agg(F.max(F.struct("week", "downloads")).alias("last"))
            .select("pipeline_tag", F.col("last.week").alias("last_week"), F.col("last.downloads").alias("last_downloads")))
    target_month = F.add_months(F.trunc(newest, "month"), 1)
    target_x = F.datediff(F.date_add(target_month, 14), newest) / F.lit(7.0)
    out = last.join(trend, "pipeline_tag")
    value = F.greatest(F.col("intercept") + F.col("slope") * target_x, F.lit(0.0))
    return out.select("pipeline_tag", "last_week", "last_downloads", F.col("n").alias("weeks_used"),
                      F.col("slope").alias("slope_per_week"), target_month.alias("forecast_month"),
                      F.round(value).cast("long").alias("forecast_downloads"))
