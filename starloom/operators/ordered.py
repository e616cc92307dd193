"""Look at the row before each row without sorting a whole table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, order: str, name: str) -> DataFrame:
    """``df`` with ``name``: the value of ``order`` in the row before, NULL for the first row.

    Rows with a NULL in ``order`` are dropped.  The rows are cut into ranges
    of ``order`` and each range is sorted by itself.  The first row of a range
    takes the greatest value of the ranges before it; one value per range
    passes through Spark's driver for that.
    """
    spark = df.sparkSession
    ranged = df.where(F.col(order).isNotNull()).repartitionByRange(order).withColumn("__range", F.spark_partition_id()).checkpoint()
    ends = ranged.groupBy("__range").agg(F.max(order).alias("__end"))
    following, carried = [], None
    for own in sorted(ends.collect()):
        following.append((own["__range"], carried))
        carried = own["__end"]
    before = spark.createDataFrame(following, ends.schema)
    inside = F.lag(order).over(Window.partitionBy("__range").orderBy(order))
    return ranged.withColumn(name, inside).join(F.broadcast(before), "__range").withColumn(
        name, F.coalesce(name, "__end")).drop("__range", "__end")
