"""Stored tables on a shared file system.

Plain Parquet has no transactions, so a table that is replaced is written
as a new version folder and becomes visible only once Spark's commit has
written ``_SUCCESS`` into it; readers always take the newest committed
version.  Tables that only grow are appended partition by partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when Spark finished writing the folder (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """``df`` with a rebalance on the partition columns, for partitioned writes (unchanged otherwise)."""
    return df.hint("rebalance", *partition_by) if partition_by else df


class VersionedTable:
    """A table replaced as a whole on each publish, readable at any time.

    Versions live in ``<path>/v=00001`` and up.  ``publish`` writes the next
    version; a failed write leaves no ``_SUCCESS`` and is ignored by readers.
    Writing a new folder also lets a job read the current version while it
    computes the next one, which Parquet forbids for an in-place overwrite.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._own: set[int] = set()  # versions that this object wrote

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith(_VERSION_PREFIX) and committed(self.spark, f"{self.path}/{name}"):
                out.append(int(name[len(_VERSION_PREFIX):]))
        return sorted(out)

    def latest_version(self) -> int | None:
        """The newest committed version, checking markers from the newest folder down."""
        names = [n for n in list_dirs(self.spark, self.path) if n.startswith(_VERSION_PREFIX)]
        for n in sorted(names, key=lambda x: int(x[len(_VERSION_PREFIX):]), reverse=True):
            if committed(self.spark, f"{self.path}/{n}"):
                return int(n[len(_VERSION_PREFIX):])
        return None

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:05d}"

    def current(self) -> DataFrame | None:
        v = self.latest_version()
        if v is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(v))

    def publish(self, df: DataFrame, partition_by: list[str] | None = None, rebalance: bool = True) -> DataFrame:
        """Write ``df`` as the next version and return it as stored.

        Partitioned writes are rebalanced on the partition columns first:
        adaptive execution then merges small partitions and splits skewed
        ones, so each partition gets a few files of sensible size instead of
        one file per task and partition value.  Pass ``rebalance=False`` when
        the partition values are few and the input is already sized by a
        shuffle.
        """
        names = [n for n in list_dirs(self.spark, self.path) if n.startswith(_VERSION_PREFIX)]
        nxt = max((int(n[len(_VERSION_PREFIX):]) for n in names), default=0) + 1
        target = self.version_path(nxt)
        out = rebalanced(df, partition_by) if rebalance else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._own.add(nxt)
        return self.current()

    def drop_older(self) -> None:
        """Delete every version before the newest, so that no replaced row stays in a file.

        Only versions that this object wrote are deleted.  If others are left
        over from earlier runs, it raises and names them, and deletes nothing.
        """
        newest = self.latest_version()
        older = [int(n[len(_VERSION_PREFIX):]) for n in list_dirs(self.spark, self.path) if n.startswith(_VERSION_PREFIX)]
        older = [v for v in older if newest is not None and v < newest]
        foreign = [self.version_path(v) for v in older if v not in self._own]
        if foreign:
            raise RuntimeError(f"older versions from other runs still hold replaced rows: {', '.join(foreign)}")
        for v in older:
            fs, p = _fs(self.spark, self.version_path(v))
            fs.delete(p, True)


class AppendTable:
    """A table that only grows: each append is one Spark job, visible at its commit."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())

    def append(self, df: DataFrame) -> None:
        writer = rebalanced(df.select(*self.schema.fieldNames()), self.partition_by).write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Publish a result as a temporary view (``kind="view"``) or a fully replaced table (``"table"``).

    A table is written as a new committed version under ``<root>/<name>``
    and read back; a view is only named, so it stays lazy.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if root is None:
            raise ValueError("a table needs the folder it is stored in")
        return VersionedTable(df.sparkSession, f"{root.rstrip('/')}/{name}").publish(df, partition_by)
    raise ValueError(f"unknown kind {kind!r}")
