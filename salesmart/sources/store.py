"""Month-partitioned tables with atomic snapshot commits.

Layout below a table root (any Hadoop-compatible file system)::

    data/run=<id>/<part_col>=<value>/part-*.parquet   month data written by one run
    _snapshots/<version>.json                         committed table versions

A snapshot lists, per partition value, the data folder that holds it.  A
job writes its new partition folders first and then commits by creating the
next snapshot file, which fails if another job was faster; readers open the
newest snapshot.  So readers see the old table or the new one, never a
half-written one; a job that stops before its commit leaves the previous
snapshot in force, and re-running it produces the same rows.  Partitions a
job does not touch keep pointing at their existing folders: they are neither
read nor rewritten.

Jobs that ran at the same time both land if they changed different months:
the slower one commits onto the newer snapshot.  If they changed the same
month, the slower one fails and leaves the table as it is.

Changes can also be appended: the snapshot then lists further folders for a
month, whose rows are summed with the others on reading until they are
folded into one folder.

(A lakehouse table format would provide the same guarantees; this keeps the
library dependency-free on plain Parquet.)
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CommitConflict(RuntimeError):
    """Another job changed the same months, or committed the same version first."""


@dataclass(frozen=True)
class Unused:
    """What a cleanup of a table may delete: snapshot files first, then data folders."""

    snapshots: list[str]
    folders: list[str]


class FileSystem:
    """Thin access to the Hadoop file system of a path (works for HDFS, object stores, local)."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.path(root).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_exclusive(self, p: str, text: str) -> bool:
        """Write ``text`` to ``p`` in one step; False if ``p`` already exists, even if only just now.

        A rename onto an existing file fails on HDFS, but replaces it on a local disk; there a hard
        link does what is needed.
        """
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        out = self.fs.create(self.path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        written = self.fs.resolvePath(self.path(tmp)).toUri()
        if written.getScheme() != "file":
            ok = self.fs.rename(self.path(tmp), self.path(p))
        else:
            source = self._jvm.java.io.File(written.getPath()).toPath()
            try:
                self._jvm.java.nio.file.Files.createLink(source.resolveSibling(self.path(p).getName()), source)
                ok = True
            except Py4JJavaError as e:
                if e.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                    raise
                ok = False
        if self.exists(tmp):
            self.fs.delete(self.path(tmp), False)
        return bool(ok)

    def changed_at(self, p: str) -> float:
        """Latest change of a file, or of anything directly in a folder, in seconds."""
        path = self.path(p)
        found = [self.fs.getFileStatus(path), *self.fs.listStatus(path)]
        return max(s.getModificationTime() for s in found) / 1000

    def size(self, p: str) -> int:
        return int(self.fs.getContentSummary(self.path(p)).getLength())

    def file_count(self, p: str) -> int:
        return sum(1 for n in self.list_names(p) if n.endswith(".parquet"))



class PartitionedTable:
    """A table partitioned by one string column, committed by snapshot."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part_col: str):
        self.spark, self.root, self.schema, self.part_col = spark, root.rstrip("/"), schema, part_col
        self.fs = FileSystem(spark, self.root)

    # --- snapshots -------------------------------------------------------------------------
    def _snap_dir(self) -> str:
        return f"{self.root}/_snapshots"

    def versions(self) -> list[int]:
        return sorted(int(n[:-5]) for n in self.fs.list_names(self._snap_dir())
                      if n.endswith(".json") and n[:-5].isdigit())

    def version(self) -> int:
        return max(self.versions(), default=0)

    def _snapshot_file(self, version: int) -> str:
        return f"{self._snap_dir()}/{version:012d}.json"

    def snapshot(self, version: int | None = None) -> dict:
        v = self.version() if version is None else version
        if v == 0:
            return {"version": 0, "partitions": {}, "meta": {}}
        return json.loads(self.fs.read_text(self._snapshot_file(v)))

    def commit(self, base: dict, partitions: dict[str, str], meta: dict | None = None,
               deltas: dict[str, list[str]] | None = None, sums: Sequence[str] = ()) -> dict:
        """Publish a new version built on ``base``; fails if someone else committed meanwhile.

        ``meta`` is added to that of ``base``; values that are dicts are merged.
        """
        merged = dict(base.get("meta", {}))
        for k, v in (meta or {}).items():
            merged[k] = {**merged.get(k, {}), **v} if isinstance(v, dict) else v
        snap = {"version": base["version"] + 1, "partitions": dict(sorted(partitions.items())), "meta": merged}
        if deltas:
            snap |= {"deltas": dict(sorted(deltas.items())), "sums": list(sums or base.get("sums", ()))}
        if not self.fs.create_exclusive(self._snapshot_file(snap["version"]), json.dumps(snap)):
            raise CommitConflict(f"version {snap['version']} of {self.root} was committed concurrently")
        return snap

    def _commit_latest(self, base: dict, attempt: Callable[[dict], dict]) -> dict:
        """Run ``attempt`` on ``base``, and on the newest snapshot for as long as others are faster."""
        while True:
            try:
                return attempt(base)
            except CommitConflict:
                newest = self.snapshot()
                if newest["version"] == base["version"]:
                    raise
                base = newest

    def publish(self, base: dict, folders: dict[str, str | None], meta: dict | None = None,
                same_rows: bool = False) -> dict:
        """Point some partitions at new folders (None: drop the partition), whatever happened to others.

        Fails if another job changed one of them since ``base``.  With ``same_rows`` the new folders hold
        the same rows as before; changes appended meanwhile then stay.
        """
        def attempt(latest: dict) -> dict:
            deltas = dict(latest.get("deltas", {}))
            for v in folders:
                was, now = base.get("deltas", {}).get(v, []), deltas.pop(v, [])
                since = now[len(was):] if same_rows and now[:len(was)] == was else []
                if latest["partitions"].get(v) != base["partitions"].get(v) or now != was + since:
                    raise CommitConflict(f"{self.part_col}={v} of {self.root} was changed by another job")
                if since:
                    deltas[v] = since
            partitions = {v: f for v, f in (latest["partitions"] | folders).items() if f is not None}
            return self.commit(latest, partitions, meta, deltas)

        return self._commit_latest(base, attempt)

    # --- reading ---------------------------------------------------------------------------
    def read(self, values: Iterable[str] | None = None, snap: dict | None = None) -> DataFrame:
        """Rows of the chosen partitions (all by default) of a snapshot (the latest by default).

        Partitions with appended changes come summed: one row for all that differ only in the
        columns that the snapshot names as sums.
        """
        snap = self.snapshot() if snap is None else snap
        parts, deltas = snap["partitions"], snap.get("deltas", {})
        chosen = sorted(parts.keys() | deltas.keys() if values is None else set(values))
        whole = self._read_folders([parts[v] for v in chosen if v in parts and v not in deltas])
        changed = [v for v in chosen if v in deltas]
        if not changed:
            return whole
        rows = self._read_folders([f for v in changed for f in [*filter(None, [parts.get(v)]), *deltas[v]]])
        cols, sums = [f.name for f in self.schema.fields], snap["sums"]
        summed = rows.groupBy(*[c for c in cols if c not in sums]).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
        return whole.unionByName(summed.select(*cols))

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        by_base: dict[str, list[str]] = {}
        for folder in sorted(folders):
            by_base.setdefault(folder.split("=")[0].rsplit("/", 1)[0], []).append(f"{self.root}/{folder}")
        out = None
        for base, paths in sorted(by_base.items()):
            rows = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/{base}").parquet(*paths).select(*cols)
            out = rows if out is None else out.unionByName(rows)
        return self.spark.createDataFrame([], self.schema) if out is None else out

    # --- writing ---------------------------------------------------------------------------
    def new_run(self) -> str:
        return f"data/run={uuid.uuid4().hex}"

    def write_run(self, df: DataFrame, run: str) -> list[str]:
        """Write ``df`` partitioned by the partition column into a fresh run folder.

        Returns the partition values written (found by listing the folder, not by
        scanning the data).  Several files of one month come only from large months.
        """
        cols = [f.name for f in self.schema.fields]
        # REBALANCE lets AQE cut each partition value into advisory-sized tasks: small months
        # become one file, a month holding a large share of the rows is split over many tasks.
        (df.select(*cols).hint("rebalance", self.part_col)
           .write.mode("errorifexists").partitionBy(self.part_col).parquet(f"{self.root}/{run}"))
        prefix = f"{self.part_col}="
        return sorted(n[len(prefix):] for n in self.fs.list_names(f"{self.root}/{run}") if n.startswith(prefix))

    def folder(self, run: str, value: str) -> str:
        return f"{run}/{self.part_col}={value}"

    def replace_partitions(self, df: DataFrame, values: Sequence[str] | None,
                           meta: dict | None = None, check=None) -> dict:
        """Swap the given partitions (all partitions when ``values`` is None) for the rows of ``df``.

        Partitions listed but without rows in ``df`` are removed; all others keep
        their folders.  ``check(run_df)`` may verify the written rows before the commit.
        """
        base = self.snapshot()
        run = self.new_run()
        written = {v: self.folder(run, v) for v in self.write_run(df, run)}
        if check is not None:
            check(self._read_folders(list(written.values())))
        if values is None:
            return self.commit(base, written, meta)
        stray = sorted(written.keys() - set(values))
        if stray:
            raise ValueError(f"rows for partitions outside the replaced set: {stray[:5]}")
        return self.publish(base, dict.fromkeys(values) | written, meta)

    def append(self, df: DataFrame, sums: Sequence[str], admit: Callable[[dict], tuple[dict, dict] | None]) -> dict | None:
        """Add the rows of ``df`` as changes: reading sums them with the rows they belong to.

        ``admit`` gets the newest snapshot and returns the one to build on with what to note in its
        meta, or None if the rows are in the table already.
        """
        run = self.new_run()
        written = self.write_run(df, run)

        def attempt(latest: dict) -> dict | None:
            admitted = admit(latest)
            if admitted is None:
                return None
            base, meta = admitted
            deltas = dict(base.get("deltas", {}))
            for v in written:
                deltas[v] = [*deltas.get(v, []), self.folder(run, v)]
            return self.commit(base, base["partitions"], meta, deltas, sums)

        return self._commit_latest(self.snapshot(), attempt)

    # --- upkeep ----------------------------------------------------------------------------
    def _is_scattered(self, folder: str, target_bytes: int) -> bool:
        """Whether a folder has more files than it needs and they are small, a quarter of the target at most."""
        path = f"{self.root}/{folder}"
        files, size = self.fs.file_count(path), self.fs.size(path)
        return files > max(1, math.ceil(size / target_bytes)) and size / files < target_bytes / 4

    def compact(self, values: Sequence[str] | None = None, target_bytes: int = TARGET_FILE_BYTES,
                changes: int = 1) -> dict:
        """Rewrite partitions that consist of many small files, or have appended changes, in one job.

        Only partitions with at least ``changes`` appended changes count for the latter.  Row counts and
        sums are compared before the commit.
        """
        base = self.snapshot()
        deltas = base.get("deltas", {})
        due = sorted(v for v in base["partitions"].keys() | deltas.keys()
                     if (values is None or v in values)
                     and (len(deltas.get(v, [])) >= changes
                          or v not in deltas and self._is_scattered(base["partitions"][v], target_bytes)))
        if not due:
            return base
        run = self.new_run()
        rows = self.read(due, base)
        new = {v: self.folder(run, v) for v in self.write_run(rows, run)}
        if self._profile(rows) != self._profile(self._read_folders(list(new.values()))):
            raise RuntimeError("compaction changed partition contents; nothing was committed")
        return self.publish(base, new, {"compacted": due}, same_rows=True)

    def _profile(self, rows: DataFrame) -> dict:
        """Row count and sum of every bigint column per partition."""
        metrics = [f.name for f in self.schema.fields if isinstance(f.dataType, T.LongType)]
        aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(c) for c in metrics]
        return {r[self.part_col]: tuple(r[1:]) for r in rows.groupBy(self.part_col).agg(*aggs).collect()}

    def unused(self, keep_days: float = 5) -> Unused:
        """Snapshots that are outdated, and data folders that no other snapshot needs.

        The latest snapshot and those of the last ``keep_days`` count as needed.  A folder that no
        snapshot has ever named may belong to a load that still runs, so it only counts as unused once
        nothing in it has changed for ``keep_days``.  Nothing is deleted here.
        """
        limit = time.time() - keep_days * 86_400
        *earlier, latest = self.versions() or [0]
        outdated = [v for v in earlier if self.fs.changed_at(self._snapshot_file(v)) < limit]

        def named(versions: Iterable[int]) -> set[str]:
            snaps = [self.snapshot(v) for v in versions]
            return {f for s in snaps for f in [*s["partitions"].values(), *sum(s.get("deltas", {}).values(), [])]}

        needed, released = named({*earlier, latest} - {*outdated}), named(outdated)
        stored = [f"data/{run}/{month}" for run in self.fs.list_names(f"{self.root}/data")
                  for month in self.fs.list_names(f"{self.root}/data/{run}") if month.startswith(f"{self.part_col}=")]
        folders = [f for f in stored if f not in needed
                   and (f in released or self.fs.changed_at(f"{self.root}/{f}") < limit)]
        return Unused([self._snapshot_file(v) for v in outdated], [f"{self.root}/{f}" for f in sorted(folders)])
