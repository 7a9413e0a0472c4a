"""Snapshot store: one folder per run, never overwritten in place.

Layout: ``<root>/<dataset>/run_id=<R>/version=<V>/`` holding Parquet files.
A write always goes to a new version folder and becomes visible only when
its ``_COMPLETE`` marker is written after the data, so a reader never sees
a partial run and a rerun of R supersedes the earlier copy of R without
touching it or any other run.  An empty snapshot is never published: its
version folder, made by the same call, is removed again and the previous
baseline stays in force.

Streams leave runs in many small files, and reruns leave replaced versions.
`upkeep` merges the one and removes the other, once no reader can still be using them.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMPLETE = "_COMPLETE"

# Merged files have about this size.
FILE_BYTES = 256 << 20

# Version folders that this process wrote; no others are ever removed.
_WRITTEN: set[str] = set()


def new_version() -> str:
    """A version name that sorts after all earlier ones."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class SnapshotStore:
    """Per-run snapshots of one or more datasets below ``root``."""

    def __init__(self, spark: SparkSession, root: str, key: str = "run_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _has_data(self, path: str) -> bool:
        """Whether a version folder holds any data file (at any depth)."""
        fs, p = self._path(path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return True
        return False

    def _exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def dataset_path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}"

    def versions(self, dataset: str) -> dict[str, str]:
        """Newest completed version folder of each run of ``dataset``."""
        return {run: done[-1] for run, done in self.completed(dataset).items()}

    def completed(self, dataset: str) -> dict[str, list[str]]:
        """All completed version folders of each run of ``dataset``, the oldest first."""
        base = self.dataset_path(dataset)
        out: dict[str, list[str]] = {}
        prefix = f"{self.key}="
        for run_dir in self._list_dirs(base):
            if not run_dir.startswith(prefix):
                continue
            done = [f"{base}/{run_dir}/{v}" for v in sorted(self._list_dirs(f"{base}/{run_dir}"))
                    if v.startswith("version=") and self._exists(f"{base}/{run_dir}/{v}/{COMPLETE}")]
            if done:
                out[run_dir[len(prefix):]] = done
        return out

    def runs(self, dataset: str) -> list[str]:
        """Sorted run ids with a completed snapshot."""
        return sorted(self.versions(dataset))

    def baseline_run(self, dataset: str, before: str) -> str | None:
        """The newest completed run strictly before ``before``."""
        earlier = [r for r in self.runs(dataset) if r < before]
        return max(earlier) if earlier else None

    def read(self, dataset: str, runs: list[str] | None = None) -> DataFrame | None:
        """Completed snapshots of ``runs`` (default all) with a ``run_id`` column.

        Runs published empty hold no data files and are left out; None when
        nothing with data is left.
        """
        versions = self.versions(dataset)
        chosen = [versions[r] for r in sorted(versions)
                  if (runs is None or r in runs) and self._has_data(versions[r])]
        if not chosen:
            return None
        df = (self.spark.read.option("basePath", self.dataset_path(dataset))
              .option("mergeSchema", "true").parquet(*chosen))
        return df.drop("version").withColumn(self.key, F.col(self.key).cast("string"))

    def prepare(self, dataset: str, run_id: str, df: DataFrame, version: str | None = None,
                partition_by: list[str] | None = None) -> tuple[str, int]:
        """Write ``df`` as a version of run ``run_id`` that readers do not see yet; its folder and row count."""
        target = f"{self.dataset_path(dataset)}/{self.key}={run_id}/version={version or new_version()}"
        data = df.drop(self.key) if self.key in df.columns else df
        seen = Observation()
        data = data.observe(seen, F.count(F.lit(1)).alias("rows"))
        writer = data.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        _WRITTEN.add(target)
        return target, int(seen.get.get("rows", 0))

    def complete(self, target: str) -> None:
        """Show a prepared version to readers; harmless if they see it already."""
        fs, p = self._path(target)
        if not fs.exists(p):
            fs.mkdirs(p)
        fs.create(self._path(f"{target}/{COMPLETE}")[1]).close()

    def discard(self, target: str) -> None:
        """Remove a prepared version that this process wrote and never completed."""
        if target in _WRITTEN and not self._exists(f"{target}/{COMPLETE}"):
            fs, p = self._path(target)
            fs.delete(p, True)
            _WRITTEN.discard(target)

    def write(self, dataset: str, run_id: str, df: DataFrame, allow_empty: bool = False,
              partition_by: list[str] | None = None) -> int:
        """Publish ``df`` as run ``run_id``; returns the row count.

        Without ``allow_empty`` an empty ``df`` is not published and 0 is
        returned.  ``partition_by`` splits the run's files further (for
        example a landing batch by the runs it carries).
        """
        target, rows = self.prepare(dataset, run_id, df, partition_by=partition_by)
        if rows == 0 and not allow_empty:
            self.discard(target)
            return 0
        self.complete(target)
        return rows

    def _merge(self, version: str, file_bytes: int) -> str | None:
        """Rewrite a version that lies in more files than it needs; None if it is fine as it is.

        The merged version comes right after the one it copies and before any
        later rerun, so it never hides newer rows.
        """
        fs, p = self._path(version)
        sizes = [f.getLen() for f in fs.listStatus(p) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
        files = max(1, math.ceil(sum(sizes) / file_bytes))
        # Versions split into folders by a column hold no files here and stay as they are.
        if len(sizes) <= 2 * files:
            return None
        merged = f"{version}-merged-{uuid.uuid4().hex[:8]}"
        rows = self.spark.read.parquet(version)
        rows.repartition(files).write.mode("errorifexists").parquet(merged)
        _WRITTEN.add(merged)
        if self.spark.read.schema(rows.schema).parquet(merged).count() != rows.count():
            raise RuntimeError(f"{merged} does not hold the rows of {version}")
        fs.create(self._path(f"{merged}/{COMPLETE}")[1]).close()
        return merged

    def upkeep(self, dataset: str, now: _dt.datetime | None = None, wait: _dt.timedelta = _dt.timedelta(),
               file_bytes: int = FILE_BYTES) -> list[str]:
        """Merge small files and remove versions that were replaced at least ``wait`` before ``now``.

        Readers see the same rows before, during and after.  A reader that has begun
        keeps its files for the waiting time, which should exceed the longest job.
        Unfinished versions are left alone.  Only versions written by this process
        are removed; the others that could go are returned, for whoever owns the storage.
        """
        left = []
        for done in self.completed(dataset).values():
            merged = self._merge(done[-1], file_bytes)
            done = [*done, merged] if merged else done
            for version, newer in zip(done, done[1:]):
                fs, marker = self._path(f"{newer}/{COMPLETE}")
                replaced = _dt.datetime.fromtimestamp(fs.getFileStatus(marker).getModificationTime() / 1000, _dt.timezone.utc)
                if replaced + wait > (now or _dt.datetime.now(_dt.timezone.utc)):
                    continue
                if version not in _WRITTEN:
                    left.append(version)
                    continue
                # The marker goes first: a half-removed version is not complete.
                fs.delete(self._path(f"{version}/{COMPLETE}")[1], False)
                fs.delete(self._path(version)[1], True)
                _WRITTEN.discard(version)
        return left
