"""Named tables: a folder of Parquet tables or the Spark catalog.

Jobs refer to inputs by table name (``web_hits``, ``bot_registry``...). A
:class:`TableDirectory` maps a name to ``<root>/<name>.parquet``; a
:class:`CatalogTables` maps it to a catalog table. Both list their names so
that the registry can be found by prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableDirectory:
    """Tables stored as ``<root>/<name>.parquet`` on any Hadoop file system."""

    suffix = ".parquet"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        """Open one table; raises ``AnalysisException`` when it does not exist."""
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        fs, path = _filesystem(self.spark, self.path(name))
        return fs.exists(path)

    def names(self) -> list[str]:
        fs, root = _filesystem(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.endswith(self.suffix):
                out.append(name[: -len(self.suffix)])
        return sorted(out)


class CatalogTables:
    """Tables of the Spark catalog, optionally within one database."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def names(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database))


def _filesystem(spark: SparkSession, path: str):
    """Hadoop ``FileSystem`` and ``Path`` for a path, through the JVM gateway."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def filesystem(spark: SparkSession, path: str):
    """Public handle on the Hadoop file system that holds ``path``."""
    return _filesystem(spark, path)
