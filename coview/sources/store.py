"""A versioned snapshot store of Parquet tables with an append-only commit log.

Layout under ``root``::

    _commits/v<version>.json      one small file per committed version
    v<version>-<token>/<table>/   the files written by that attempt

A writer puts every table of a new version into a fresh folder and adds the
commit file last.  Readers look only at committed versions, so a run that
stops before its commit leaves the previous snapshot intact and can simply
be rerun; nothing is ever overwritten, and no run writes where it reads.
The commit file also carries the progress marks of the jobs that fed the
snapshot, so a mark moves exactly when the data it covers is committed.

The version after a base can be committed once: the commit file is written
under another name and renamed (on a local disk: linked) to the version's, which fails if that exists.
Of two runs that started from one base, the later one is therefore refused
and can be rerun.  HDFS renames in one step; a store that does not needs one
writer at a time.

A table of a version is a list of folders, its parts: ``interactions`` grows by
the folder of a batch's new rows, and a table of counts by the folder of a batch's
increments, which are added up on reading.  Small parts are put together as they
come (:meth:`SnapshotWriter.append`), so a table of n rows has about log n parts and
a row is rewritten about log n times, however many batches there are.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coview import schemas
from coview.operators import similarity as S

# Folders that this process has made: the only ones it may delete.
_made: set[str] = set()
# A part is merged with the newer ones once it is less than this many times their size.
GROWTH = 2


def _parts(spark: SparkSession, name: str, paths: list[str], schema: T.StructType | None = None) -> DataFrame:
    schema = schema or schemas.SNAPSHOT_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def _table(spark: SparkSession, name: str, paths: list[str], schema: T.StructType | None = None) -> DataFrame:
    """The rows of a table from its parts: increments of counts are added up, other rows are put together."""
    rows = _parts(spark, name, paths, schema)
    if name not in schemas.COUNTS or len(paths) == 1:
        return rows
    keys = schemas.COUNTS[name]
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in keys))


@dataclass
class Snapshot:
    """One committed version: table name → folders, and job name → mark (epoch ms)."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, list[str]]
    marks: dict[str, int] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A table of this version.  Pair stats that a refresh did not store are made from both counts."""
        if name == "pair_stats" and name not in self.tables:
            return S.pair_stats(self.read("cooccurrence"), self.read("item_visitors"))
        return _table(self.spark, name, self.tables[name], schema)


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_path = f"{self.root}/_commits"

    def _path(self, path: str):
        """A path and its file system, which is the one that Spark reads and writes it with."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop, hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def size(self, path: str) -> int:
        """Bytes stored under ``path``."""
        folder, files = self._path(path)
        return files.getContentSummary(folder).getLength()

    def versions(self) -> list[int]:
        """The committed versions, oldest first."""
        folder, files = self._path(self.commit_path)
        if not files.exists(folder):
            return []
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        return sorted(int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json"))

    def version(self, number: int) -> Snapshot:
        path, files = self._path(self._commit_file(number))
        stream = files.open(path)
        try:
            commit = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Snapshot(self.spark, self.root, number, commit["tables"], commit["marks"])

    def latest(self) -> Snapshot | None:
        """The newest committed version, or None for an empty store."""
        versions = self.versions()
        return self.version(versions[-1]) if versions else None

    def begin(self, base: Snapshot | None = None, require_empty: bool = False) -> "SnapshotWriter":
        """Start the version after ``base``; tables and marks not rewritten are inherited from it."""
        if require_empty and (versions := self.versions()):
            raise FileExistsError(f"snapshot store {self.root} already holds version {versions[-1]}")
        return SnapshotWriter(self, base.version + 1 if base else 1, base)

    def _commit_file(self, version: int) -> str:
        return f"{self.commit_path}/v{version:06d}.json"

    def publish(self, version: int, commit: dict) -> None:
        """Add the commit file of ``version``, unless there is one."""
        target, _ = self._path(self._commit_file(version))
        draft, files = self._path(f"{self.commit_path}/.{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(commit).encode()))
        stream.close()
        if files.getUri().getScheme() == "file":
            # A local rename replaces a file that another run has just made; a link never does.
            try:
                os.link(draft.toUri().getPath(), target.toUri().getPath())
            except FileExistsError as e:
                raise self._outdated() from e
            finally:
                files.delete(draft, False)
            return
        jvm = self.spark._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            files.getUri(), self.spark._jsc.hadoopConfiguration())
        plain = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(draft, target, plain)
        except Py4JJavaError as e:
            files.delete(draft, False)
            if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
                raise
            raise self._outdated() from e

    def _outdated(self) -> RuntimeError:
        return RuntimeError(f"{self.root} has a newer version than this run started from; run it again")

    def own_folder(self, name: str) -> str:
        """A new folder for files that a job needs only while it runs."""
        folder = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        _made.add(folder)
        return folder

    def remove_own(self, folder: str) -> None:
        """Delete a folder named by :meth:`own_folder` in this process, and no other."""
        if folder in _made:
            path, files = self._path(folder)
            files.delete(path, True)
            _made.remove(folder)

    def remove_before(self, kept: Snapshot) -> list[str]:
        """Delete the files of earlier versions that ``kept`` does not use, and return the folders that stay.

        Only folders that this process has made are deleted.  Those of earlier runs are
        left to whoever keeps the store.
        """
        used = {_version_folder(p) for paths in kept.tables.values() for p in paths}
        old = {_version_folder(p) for v in self.versions() if v < kept.version
               for paths in self.version(v).tables.values() for p in paths} - used
        left = []
        for folder in sorted(old):
            path, files = self._path(folder)
            if folder in _made:
                files.delete(path, True)
                _made.remove(folder)
            elif files.exists(path):
                left.append(folder)
        return left


def _version_folder(table_path: str) -> str:
    return table_path.rsplit("/", 1)[0]


class SnapshotWriter:
    def __init__(self, store: SnapshotStore, version: int, base: Snapshot | None):
        self.store = store
        self.version = version
        self.folder = f"{store.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        self.tables: dict[str, list[str]] = dict(base.tables) if base else {}
        self.marks: dict[str, int] = dict(base.marks) if base else {}
        _made.add(self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this version and return it read back from storage.

        Reading back cuts the lineage: later steps start from the files, so a
        lost executor recomputes only the current stage.
        """
        path = self.path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.tables[name] = [path]
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df`` as a new part of table ``name`` and return that part alone.

        Earlier parts stay as they are, but for those that are not much larger than what came
        after them: these are merged with it into one.
        """
        path = self.path(f"{name}-part")
        df.write.mode("errorifexists").parquet(path)
        earlier, newest, size = list(self.tables.get(name, [])), [path], self.store.size(path)
        while earlier and (older := self.store.size(earlier[-1])) < GROWTH * size:
            newest.insert(0, earlier.pop())
            size += older
        if len(newest) > 1:
            merged = self.path(f"{name}-merged")
            _table(self.store.spark, name, newest, df.schema).hint("rebalance").write.mode("errorifexists").parquet(merged)
            newest = [merged]
        self.tables[name] = earlier + newest
        return self.store.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return _table(self.store.spark, name, self.tables[name], schema)

    def parts(self, name: str) -> DataFrame:
        """The rows of all parts of ``name``; a key of a table of counts may have several, to be added up."""
        return _parts(self.store.spark, name, self.tables[name])

    def drop(self, name: str) -> None:
        """Leave table ``name`` out of this version."""
        self.tables.pop(name, None)

    def set_mark(self, job: str, mark_ms: int) -> None:
        self.marks[job] = int(mark_ms)

    def commit(self, note: str = "") -> Snapshot:
        """Add the commit file; only now does the version become visible.

        Refused if another writer has committed a version after the same base.
        """
        self.store.publish(self.version, {"committed_ms": int(time.time() * 1000), "tables": self.tables,
                                          "marks": self.marks, "note": note})
        return Snapshot(self.store.spark, self.store.root, self.version, dict(self.tables), dict(self.marks))
