"""Tables under one root, on any Hadoop-compatible file system.

A table is a plain Parquet folder, ``<root>/<table>``, that always holds the rows
of the last run alone, so any reader of Parquet can use it. A run writes to
``<root>/_staged`` first. Once all its rows are there, the table's folder moves to
``<root>/_history/<table>/<run id>`` and the new one takes its place:

* a failed or interrupted run never exposes partial output, and a restart
  simply writes afresh;
* a job may read a table and replace it in the same run (an upsert), which a
  plain overwrite of the same path cannot do;
* nothing is ever deleted by the library; old runs can be pruned under ``_history``.

A run that stops between the two moves leaves no current folder; ``Lake.read``
then gives the run before. Each table has one writer at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"
_STAGED = "_staged"
_HISTORY = "_history"


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, old = _fs(spark, source)
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"could not move {source} to {target}")


class Lake:
    """Named tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str) -> str:
        """Replace the rows of ``name`` by those of ``df`` and return its folder."""
        run, current = new_run_id(), self.path(name)
        staged = f"{self.root}/{_STAGED}/{name}/{run}"
        df.write.mode("errorifexists").parquet(staged)
        if _exists(self.spark, current):
            _move(self.spark, current, f"{self.root}/{_HISTORY}/{name}/{run}")
        _move(self.spark, staged, current)
        self.spark.catalog.refreshByPath(current)
        return current

    def _committed_path(self, name: str) -> str | None:
        """Folder of the last complete run of ``name``."""
        if _exists(self.spark, f"{self.path(name)}/{_MARKER}"):
            return self.path(name)
        history = f"{self.root}/{_HISTORY}/{name}"
        if not _exists(self.spark, history):
            return None
        fs, jpath = _fs(self.spark, history)
        runs = sorted(status.getPath().getName() for status in fs.listStatus(jpath))
        return next((f"{history}/{run}" for run in reversed(runs) if _exists(self.spark, f"{history}/{run}/{_MARKER}")), None)

    def exists(self, name: str) -> bool:
        return self._committed_path(name) is not None

    def read(self, name: str) -> DataFrame:
        """The rows that the last complete run wrote to ``name``."""
        path = self._committed_path(name)
        if path is None:
            raise FileNotFoundError(f"no complete table {name!r} under {self.root}")
        return self.spark.read.parquet(path)


_BATCH_PREFIX = "batch="
_COMPACT_PREFIX = "compacted="


class BatchTable:
    """An append-only table written one micro-batch at a time, exactly once.

    Each batch goes to ``<table>/batch=<batch id>-<run>``. A batch whose id
    already has a committed folder is skipped, so a batch replayed after a
    restart is not applied twice; a batch that failed before committing left
    no visible files and is simply written again. Readers see the union of
    the committed batches and resolve it (latest version, sums) themselves.

    ``compact`` writes the resolved rows of all batches up to some id as one
    committed ``compacted=<id>`` folder; readers then take the newest
    compacted folder plus the batches after it. Because every resolution
    used here (latest version, sums, distinct) gives the same answer over a
    resolved base as over the raw batches, compaction never changes a result;
    it only bounds the number of folders and small files.
    """

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.spark = lake.spark
        self.path = lake.path(name)

    def _committed(self, prefix: str = _BATCH_PREFIX) -> list[str]:
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                    out.append(name)
        return sorted(out)

    @staticmethod
    def _id(name: str, prefix: str) -> int:
        return int(name[len(prefix):].split("-")[0])

    def committed_batch_ids(self) -> set[int]:
        return {self._id(n, _BATCH_PREFIX) for n in self._committed()}

    def _base(self) -> tuple[str | None, int]:
        """Newest committed compacted folder and the last batch id it covers (-1 without one)."""
        compacted = self._committed(_COMPACT_PREFIX)
        if not compacted:
            return None, -1
        newest = max(compacted, key=lambda n: self._id(n, _COMPACT_PREFIX))
        return newest, self._id(newest, _COMPACT_PREFIX)

    def next_id(self) -> int:
        """An id above those of all batches so far."""
        return max(self.committed_batch_ids() | {self._base()[1]}) + 1

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if batch_id in self.committed_batch_ids() or batch_id <= self._base()[1]:
            return False
        target = f"{self.path}/{_BATCH_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        return True

    def _paths(self, last: int | None = None) -> list[str]:
        base, upto = self._base()
        paths = [f"{self.path}/{base}"] if base else []
        for n in self._committed():
            batch = self._id(n, _BATCH_PREFIX)
            if batch > upto and (last is None or batch <= last):
                paths.append(f"{self.path}/{n}")
        return paths

    def pending(self) -> int:
        """Number of committed batches not yet covered by a compacted folder."""
        return len(self._paths()) - (1 if self._base()[0] else 0)

    def read(self, schema) -> DataFrame:
        """The newest compacted rows plus later batches (empty frame of ``schema`` without any)."""
        paths = self._paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self, schema, resolve) -> bool:
        """Write ``resolve(rows)`` of everything committed so far as a compacted folder."""
        ids = self.committed_batch_ids()
        _, upto = self._base()
        last = max(ids) if ids else -1
        if last <= upto:
            return False
        # Exactly the base and the batches up to ``last``, even if more land meanwhile.
        rows = self.spark.read.schema(schema).parquet(*self._paths(last))
        target = f"{self.path}/{_COMPACT_PREFIX}{last:012d}-{uuid.uuid4().hex[:8]}"
        resolve(rows).select(*[f.name for f in self.spark.createDataFrame([], schema).schema.fields]).write.mode(
            "errorifexists").parquet(target)
        return True
