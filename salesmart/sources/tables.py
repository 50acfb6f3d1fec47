"""Readers for the source tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a directory of
files).  Known tables are read with their declared schema, so scans are
column-pruned and filters reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..schemas import MART_SCHEMA, REQUIRED_MART_COLUMNS, TABLE_SCHEMAS
from .store import PartitionedTable


@dataclass(frozen=True)
class Sources:
    """Location of the source tables of one deployment.

    ``mart_table``, when given, is the root of a mart maintained by the upkeep jobs
    (a snapshot-committed table); reports then read its latest snapshot instead
    of ``<root>/device_mart.parquet``.
    """

    root: str
    mart_table: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path(name), name)

    def fact(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "line_results")

    def mart(self, spark: SparkSession) -> DataFrame:
        if self.mart_table is None:
            stored = spark.read.parquet(self.path("device_mart"))
            # Under the declared schema an absent column would read as NULL, text counts fail.
            return self.read(spark, "device_mart") if _as_declared(stored) else stored
        return self._maintained(spark).read()

    def mart_version(self, spark: SparkSession) -> str:
        """Identity of the mart contents: the path, plus snapshot version or state of the files."""
        if self.mart_table is None:
            return f"{self.path('device_mart')}@{stored_state(spark, self.path('device_mart'))}"
        return f"{self.mart_table}@{self._maintained(spark).version()}"

    def _maintained(self, spark: SparkSession) -> PartitionedTable:
        return PartitionedTable(spark, self.mart_table, MART_SCHEMA, "exec_ym")


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    schema = TABLE_SCHEMAS.get(name or "")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _as_declared(mart: DataFrame) -> bool:
    types = dict(mart.dtypes)
    return all(types.get(f.name) == f.dataType.simpleString() for f in MART_SCHEMA.fields
               if f.name in REQUIRED_MART_COLUMNS or f.name in types)


def stored_state(spark: SparkSession, path: str) -> str:
    """Size and latest modification time of a table's files (a metadata call; no data is read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    changed = max((f.getModificationTime() for f in fs.listStatus(hpath)), default=0)
    return f"{fs.getContentSummary(hpath).getLength()}-{changed}"
