"""Intermediate tables of one run, kept in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import run_dir


# Settings while a table is saved.  Small batches spare memory outside the heap and in Python workers, which keep
# what they once took.
WHILE_SAVING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_opened: ContextVar[list[Workspace] | None] = ContextVar("opened", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete at the end the folders of all jobs begun inside.

    Their results read from these folders, so write a result before the block ends.
    """
    outer, mine = _opened.get(), []
    _opened.set(mine)
    try:
        yield
    finally:
        _opened.set(outer)
        for workspace in mine:
            workspace.remove()


class Workspace:
    """A fresh folder for one run of one job.

    Saving a table cuts its lineage: what is read afterwards survives lost executors and is not
    computed again.  The shuffle files behind it go as soon as it is written, not when the driver
    happens to collect garbage, so they don't pile up over the steps of a job.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self._saved: set[str] = set()
        if (opened := _opened.get()) is not None:
            opened.append(self)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        before = {k: self.spark.conf.get(k) for k in WHILE_SAVING}
        for k, v in WHILE_SAVING.items():
            self.spark.conf.set(k, v)
        try:
            df.write.parquet(self.path(name))
        finally:
            for k, v in before.items():
                self.spark.conf.set(k, v)
        self._saved.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table that this workspace saved and that nothing reads any more."""
        if name in self._saved:
            self._delete(self.path(name))
            self._saved.remove(name)

    def remove(self) -> None:
        """Delete the folder of this run, which no other run shares."""
        self._delete(self.root)
        self._saved.clear()

    def _delete(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
